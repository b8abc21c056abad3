"""Asking-note pricing: free text such as ``~b/o 2 exa`` to a base-currency price.

Rules, in order:

1. A note without the buyout marker is priced ``code_not_buyout`` (-2).
2. The amount is the text from the first ASCII digit through the last ASCII
   white-space character, read as a decimal number (exponent and ``d``/``f``
   suffix allowed, surrounding spaces ignored). No such text, or text that is
   not a finite decimal number, gives ``code_bad_amount`` (-3).
3. The first accepted currency named anywhere in the lower-cased note, in the
   configured order, sets the rate; a -3 amount is scaled too.
4. No currency gives ``code_unknown_currency`` (-1).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stashflow.config import DEFAULT_RULES, MarketRules

# First ASCII digit through the last ASCII white-space character; (?s) lets the
# span cross line breaks.
AMOUNT_PATTERN = r"(?s)[0-9].*[ \t\n\x0B\f\r]"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?[\x00-\x20]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_of(note, rules: MarketRules = DEFAULT_RULES) -> Column:
    """The numeric amount of a note, or null when no amount can be read."""
    text = F.regexp_extract(_col(note), AMOUNT_PATTERN, 0)
    amount = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (amount < float("inf")), amount)


def _scale(amount: Column, op: str, factor: float) -> Column:
    return amount * F.lit(factor) if op == "mul" else amount / F.lit(factor)


def currency_of(note, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Token of the currency that sets the rate (first in the configured order)."""
    low = F.lower(_col(note))
    expr = None
    for token, _, _ in rules.currencies:
        cond = low.contains(token)
        expr = F.when(cond, F.lit(token)) if expr is None else expr.when(cond, F.lit(token))
    return expr


def asking_price(note, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Price in the base currency, negative codes for unusable notes; null for no note."""
    n = _col(note)
    low = F.lower(n)
    amount = F.coalesce(amount_of(n, rules), F.lit(rules.code_bad_amount))
    expr = F.when(n.isNull(), F.lit(None).cast("double")).when(
        ~low.contains(rules.buyout_marker), F.lit(rules.code_not_buyout))
    for token, op, factor in rules.currencies:
        expr = expr.when(low.contains(token), _scale(amount, op, factor))
    return expr.otherwise(F.lit(rules.code_unknown_currency))


def price_status(note, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Why a note is (un)usable: ok, not_buyout, unknown_currency or bad_amount."""
    n = _col(note)
    low = F.lower(n)
    any_currency = None
    for token, _, _ in rules.currencies:
        c = low.contains(token)
        any_currency = c if any_currency is None else (any_currency | c)
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(~low.contains(rules.buyout_marker), F.lit("not_buyout"))
            .when(~any_currency, F.lit("unknown_currency"))
            .when(amount_of(n, rules).isNull(), F.lit("bad_amount"))
            .otherwise(F.lit("ok")))
