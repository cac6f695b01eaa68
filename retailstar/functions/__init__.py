"""Column expressions: timestamp parsing, text normal forms, ids, money."""

from retailstar.functions.ids import full_id, short_id
from retailstar.functions.money import cents
from retailstar.functions.text import (category_key, city_key, status_key,
                                       state_key, utf8_bytes)
from retailstar.functions.timestamps import (has_zone_offset, order_date,
                                             parse_purchase_time,
                                             partition_text)

__all__ = [
    "cents", "category_key", "city_key", "status_key", "state_key", "utf8_bytes",
    "has_zone_offset", "order_date", "parse_purchase_time", "partition_text", "full_id", "short_id",
]
