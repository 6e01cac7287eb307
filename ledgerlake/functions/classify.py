"""Transaction classification under the two rule sets.

A rule set is an ordered list of (type, predicate); the first matching rule wins and
a line matching none is a SALE. A NULL input makes every predicate that reads it false.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import ADJUSTMENT_CODES, SHIPPING_CODES

Rule = tuple[str, Callable[[Column, Column, Column], Column]]

# Warehouse rules: the invoice prefix in either case, the stock code compared exactly.
WAREHOUSE_RULES: Sequence[Rule] = (
    ("CANCELLATION", lambda inv, code, qty: inv.like("C%") | inv.like("c%")),
    ("ADJUSTMENT", lambda inv, code, qty: inv.like("A%") | inv.like("a%")),
    ("SHIPPING", lambda inv, code, qty: code.isin(*SHIPPING_CODES)),
    ("WRITE_OFF", lambda inv, code, qty: qty < 0),
)

# ETL rules: the invoice compared exactly, the stock code upper-cased.
ETL_RULES: Sequence[Rule] = (
    (
        "ADJUSTMENT",
        lambda inv, code, qty: inv.like("A%") | F.upper(code).isin(*ADJUSTMENT_CODES),
    ),
    ("CANCELLATION", lambda inv, code, qty: inv.like("C%")),
    ("WRITE_OFF", lambda inv, code, qty: qty < 0),
    ("SHIPPING", lambda inv, code, qty: F.upper(code).isin(*SHIPPING_CODES)),
)


def classify(rules: Sequence[Rule], invoice: Column, stock_code: Column, quantity: Column) -> Column:
    """Build one CASE expression from an ordered rule list."""
    expr = None
    for label, predicate in rules:
        cond = F.coalesce(predicate(invoice, stock_code, quantity), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("SALE"))


def classify_warehouse(invoice: Column, stock_code: Column, quantity: Column) -> Column:
    return classify(WAREHOUSE_RULES, invoice, stock_code, quantity)


def classify_etl(invoice: Column, stock_code: Column, quantity: Column) -> Column:
    return classify(ETL_RULES, invoice, stock_code, quantity)
