"""Convert exchange product IDs (``ABC-USD``) to symbols (``ABCUSD``) and labels (``ABC``)."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace


def product_symbol(product_id: Column | str) -> Column:
    """Remove ASCII hyphens from a product ID, preserving case and whitespace."""
    return replace(product_id, lit("-"), lit(""))


def display_label(symbol: Column | str) -> Column:
    """Remove the first occurrence of ``USD`` from a symbol."""
    return regexp_replace(symbol, "(?s)^(.*?)USD", "$1")
