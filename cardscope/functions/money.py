"""Exchange rates, USD conversion and money formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A string, and if it is a key with a number, the closing quote (group 2), the colon and the number.
STRING_OR_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+)(?:(")(\s*+:\s*+)(' + JSON_NUMBER + r')(?=\s*+[,}])|("))')

# An object of plain letters and unquoted decimal numbers, without spaces.  Possessive, so never slower than linear.
PLAIN_OBJECT = r'\A\{(?:"[A-Za-z]++":(?!0[0-9])[0-9]++(?:\.[0-9]++)?+(?:,(?=")|\}\z))++\z'


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parsed_object(text: Column, values: str) -> Column:
    """``text`` as ``map<string,values>``, NULL unless it is one whole JSON object.

    The parser ignores what follows the object it reads.  Here the object stands
    inside another one, whose last field is only found if nothing else follows.
    """
    whole = F.concat(F.lit('{"parsed object":'), text, F.lit(',"and its end":true}'))
    fields = F.from_json(whole, f"`parsed object` map<string,{values}>, `and its end` boolean", STRICT_JSON)
    return _once(fields, lambda f: F.when(
        f["and its end"], F.map_from_entries(F.map_entries(f["parsed object"]))))


def parse_rates(col) -> Column:
    """Parse a JSON object of currency -> units per USD as ``map<string,string>``.

    Numbers keep their text, with and without quotes, and nested values are kept
    as JSON text; beside nested values the parser may respell numbers.  A currency given twice keeps its last value (needs
    ``spark.sql.mapKeyDedupPolicy`` set to ``LAST_WIN``, see
    :func:`cardscope.session.configure`).  NULL, malformed JSON, text around
    the object, and anything but an object give NULL.

    Most objects are plain enough to be split at their commas and colons, which
    takes a fraction of the parser's time.
    """
    text = _c(col)
    pairs = F.btrim(F.replace(text, F.lit('"'), F.lit("")), F.lit("{}"))
    opened = F.position(F.lit("{"), text)
    nested = F.position(F.lit("{"), text, opened + 1) + F.position(F.lit("["), text) > 0
    # Numbers are quoted first, because the parser would respell them.
    quoted = F.regexp_replace(text, STRING_OR_NUMBER, "$1$2$3$2$4$2$5")
    return F.when(text.rlike(PLAIN_OBJECT), F.str_to_map(pairs, F.lit(","), F.lit(":"))).otherwise(
        _parsed_object(F.when(nested, text).otherwise(quoted), "string"))


def rate_text(rates_map, currency) -> Column:
    """The rate text stored under a per-row currency key; NULL if absent."""
    return F.try_element_at(_c(rates_map), _c(currency))


def lookup_rate(rates_map, currency) -> Column:
    """The row's own rate as ``decimal(28,18)``; NULL if absent or not numeric."""
    return rate_text(rates_map, currency).try_cast("decimal(28,18)")


def to_usd(amount, rate) -> Column:
    """``amount / rate`` rounded half away from zero to cents.

    NULL unless the rate is positive and the result fits ``decimal(10,2)``.
    """
    quotient = F.try_divide(_c(amount).cast("double"), _c(rate).cast("double"))
    return F.when(_c(rate) > 0, quotient.try_cast("decimal(10,2)"))


def rate_value(rates_text, currency) -> Column:
    """The row's own rate as a double, from the raw rates text; NULL if absent or not numeric.

    Most objects hold only numbers, which are parsed straight to doubles.  Only
    an object that does not parse that way, for a quoted number, a nested value
    or malformed JSON, is parsed again as text.
    """
    number = lambda t: F.when(t.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), t.try_cast("double"))
    # Columns named inside the function could be taken for new columns of the same query, so all come with the row.
    row = F.struct(_parsed_object(_c(rates_text), "double").alias("rates"), _c(rates_text).alias("text"), _c(currency).alias("key"))
    rate = _once(row, lambda r: F.when(r["rates"].isNotNull(), F.try_element_at(r["rates"], r["key"])).otherwise(
        _once(F.try_element_at(_parsed_object(r["text"], "string"), r["key"]), number)))
    return _once(rate, lambda r: F.when(F.abs(r) < float("inf"), r))


def to_usd_unrounded(amount, rates_text, currency) -> Column:
    """Unrounded double ``amount / rate`` from the row's raw rates text.

    The rate is looked up under the currency text exactly as given.  NULL for a
    missing amount, currency or rates, malformed JSON, an absent or
    non-numeric rate, or a zero rate; negative rates are used as they are.
    """
    return F.try_divide(_c(amount), rate_value(rates_text, currency))


def rate_pct(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0.

    Computed in decimal arithmetic so halves round exactly; returned as double.
    """
    scaled = _c(num).cast("decimal(38,6)") * F.lit(Decimal("100"))
    return F.round(F.try_divide(scaled, _c(den).cast("decimal(38,6)")), places).cast("double")


def to_millions(usd, places: int = 2) -> Column:
    """USD in millions, rounded half away from zero."""
    return F.round(_c(usd) / F.lit(Decimal("1000000")), places)


def format_millions(millions) -> Column:
    """Text such as ``$25.10M`` from an amount in millions, with exactly two decimals."""
    return F.concat(F.lit("$"), F.round(_c(millions), 2).cast("decimal(38,2)").cast("string"), F.lit("M"))
