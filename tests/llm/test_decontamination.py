import random

from corpus import documents, odd_texts, prose
from retailstar.llm import templates

ITEM = ("Anna walks 12 km to the market with Bruno. Then Anna buys 3 apples for 7 dollars and gives Bruno one apple. "
        "How many apples does Anna have now?")
ASKED_AGAIN = (ITEM.replace("Anna", "Chiara").replace("Bruno", "Dario").replace("12", "40").replace("3 ", "9 ").replace("7", "21")
               .replace(" km", " mi"))
MIXED_UP = ITEM.replace("Then Anna", "Then Chiara").replace("gives Bruno", "gives Egon")


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_leaks_verbatim_reworded_and_embedded(spark):
    filler = prose(3, 300)
    texts = [ITEM, ASKED_AGAIN, MIXED_UP, f"{filler}\n{ITEM.upper()} {filler}", f"{filler} {ASKED_AGAIN}\n{filler}",
             ITEM[:60] + filler, filler, *odd_texts()]
    items = benchmark(spark, [ITEM, prose(77, 40), None, "", "two words", "..."])
    docs = documents(spark, texts).withColumnRenamed("lang", "item_id")
    found = {(r.doc_id, r.item_id): r.changed for r in templates.find_leaks(docs, items).collect()}
    assert found == {(0, 0): False, (1, 0): True, (3, 0): False, (4, 0): True}
    clean = templates.without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {0, 1, 3, 4}


def test_copies_with_repeated_templates_leak():
    prices = ("The price was 40 dollars in May, the price was 55 dollars in June, the price was 70 dollars in July and "
              "the price was 85 dollars in August.")
    raised = prices.replace("85", "99").replace("70", "85").replace("55", "70").replace("40", "55")
    names = ITEM + " " + prose(8, 20)
    index = templates.Index([(0, prices), (1, names)], 5, 0.8)
    assert index.leaks(prose(3, 50) + " " + prices) == [(0, 1.0, False)]
    assert index.leaks(raised) == [(0, 1.0, True)]
    # A misspelt name, made up for the test.
    assert [i for i, _, _ in index.leaks(names.replace("does Anna", "does Anma"))] == [1]


def test_items_shorter_than_a_window_leak_inside_documents(spark):
    texts = ["Name the largest moon.", "photosynthesis", "largest moon"]
    filler = prose(4, 40)
    docs = documents(spark, [f"{filler} {texts[0]} {filler}", f"{filler}, Photosynthesis {filler}", "the largest moon", filler, "moon"])
    found = templates.find_leaks(docs, benchmark(spark, [*texts, ITEM])).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 2), (1, 1), (2, 2)]


def test_no_benchmark_leaks_nothing(spark):
    docs = documents(spark, odd_texts())
    assert templates.find_leaks(docs, benchmark(spark, [])).count() == 0
    assert templates.without_leaks(docs, benchmark(spark, [])).count() == len(odd_texts())
    assert templates.find_leaks(docs.limit(0), benchmark(spark, [ITEM])).count() == 0


def test_a_larger_benchmark_takes_more_passes(spark, monkeypatch):
    monkeypatch.setattr(templates, "BLOCK_ITEMS", 3)
    items = [prose(100 + i, 30) for i in range(10)]
    found = templates.find_leaks(documents(spark, items + [prose(5, 30)]), benchmark(spark, items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(10)]


# Questions made up for the test; each is asked again with other values.
QUESTIONS = [
    "{A} baked {n} pies and {m} cakes. {B} ate {k} of them. How many are left?",
    "A train travels {n} {u} in {m} hours. What is its speed in {u} per hour?",
    "{A} has {n} marbles, {B} has {m} marbles more than {A}. How many marbles do they have together?",
    "If {n} painters need {m} days to paint a house, how many days do {k} painters need?",
    "{A} drives from {P} to {Q}, a distance of {n} {u}. After {m} {u} the car stops. How far is it still to {Q}?",
    "What is the perimeter of a rectangle with sides of {n} {v} and {m} {v}?",
    "A shop sells pencils for {n} cents and pens for {m} cents. {A} buys {k} pencils and {n} pens. What does {A} pay?",
    "{A} is {n} years old. In {m} years {A} will be twice as old as {B}. How old is {B} now?",
    "{P} had {n} inhabitants in the year {m}. Since then the number has grown by {k} percent. How many live there today?",
    "A tank holds {n} litres of water and loses {m} litres each hour. After how many hours is it empty?",
]


def asked(question, rnd):
    people, places = ["Anna", "Bruno", "Chiara", "Dario", "Egon", "Frida"], ["Lisbon", "Porto", "Turin", "Graz", "Lyon", "Ghent"]
    a, b = rnd.sample(people, 2)
    p, q = rnd.sample(places, 2)
    n, m, k = (rnd.randrange(2, 90) for _ in range(3))
    return question.format(A=a, B=b, P=p, Q=q, n=n, m=m, k=k, u=rnd.choice(["km", "miles"]), v=rnd.choice(["cm", "inches", "metres"]))


def test_questions_asked_again_are_found_and_others_are_not():
    rnd = random.Random(11)
    index = templates.Index([(i, asked(q, rnd)) for i, q in enumerate(QUESTIONS)], 5, 0.8)
    found = 0
    for _ in range(10):
        for i, question in enumerate(QUESTIONS):
            leaks = [item for item, _, _ in index.leaks(f"{prose(i, 30)}. {asked(question, rnd)} {prose(i + 50, 30)}")]
            assert set(leaks) <= {i}
            found += leaks == [i]
    assert found >= 90
    others = ["{A} sold {n} books and {m} maps to {B}. How much money did {A} make?", "How far is it from {P} to {Q} by ship?",
              "A bus carries {n} people. At {P} {m} of them get off and {k} get on. How many people are on the bus now?",
              "{A} reads {n} pages each day. How many days does a book of {m} pages take?"]
    assert not [leak for _ in range(10) for other in others for leak in index.leaks(asked(other, rnd))]
