"""Column helpers. Every function returns a ``Column``; none needs a Python UDF."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "seeded_hash", "seeded_uniform", "safe_div", "logit", "norm_ppf",
    "week_start_wednesday", "epoch_ms_to_day", "epoch_ms_to_timestamp", "canonical_action",
    "ACTION_TYPES", "text_bool", "split_int_tags", "sample_skew", "sample_excess_kurtosis",
]

# Action types of the browsing log, in funnel order.
ACTION_TYPES = ("clicks", "carts", "orders")

# Hash range of the seeded hash below: 15 hexadecimal digits.
_HASH_SPAN = float(16 ** 15)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """Deterministic 60-bit integer from ``seed`` and the key columns.

    It depends only on the values, never on partitioning or retries, and is
    reproducible in any SQL engine with md5:
    ``conv(substr(md5('seed:k1:k2'), 1, 15), 16, 10)``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, *keys: str | Column) -> Column:
    """Uniform number in [0, 1) from the seeded hash."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(_HASH_SPAN)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def logit(r: str | Column) -> Column:
    """ln(r / (1 - r)); NULL at 0, at 1 and outside (0, 1)."""
    r = col_of(r).cast("double")
    return F.when((r > 0) & (r < 1), F.log(r / (F.lit(1.0) - r)))


# Rational approximation of the standard normal quantile (P. J. Acklam),
# relative error below 1.2e-9. Coefficients in their published order.
_PPF_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
          1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_PPF_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
          6.680131188771972e+01, -1.328068155288572e+01)
_PPF_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
          -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_PPF_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
          3.754408661907416e+00)
_PPF_LOW = 0.02425


def _horner(coefs, x: Column) -> Column:
    return reduce(lambda acc, c: acc * x + F.lit(c), coefs[1:], F.lit(coefs[0]))


def norm_ppf(p: str | Column) -> Column:
    """Standard normal quantile of p in (0, 1); NULL outside."""
    p = col_of(p).cast("double")
    q_mid = p - F.lit(0.5)
    r = q_mid * q_mid
    mid = _horner(_PPF_A, r) * q_mid / (_horner(_PPF_B, r) * r + F.lit(1.0))
    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lo = _horner(_PPF_C, q_lo) / (_horner(_PPF_D, q_lo) * q_lo + F.lit(1.0))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    hi = -_horner(_PPF_C, q_hi) / (_horner(_PPF_D, q_hi) * q_hi + F.lit(1.0))
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(p < _PPF_LOW, lo)
            .when(p > 1 - _PPF_LOW, hi)
            .otherwise(mid))


def week_start_wednesday(d: str | Column) -> Column:
    """The latest Wednesday on or before the date."""
    d = col_of(d)
    # weekday(): Monday 0 ... Sunday 6; Wednesday is 2.
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(2), F.lit(7)))


def epoch_ms_to_day(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(col_of(ms) / F.lit(86_400_000)).cast("int"))


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col_of(ms))


def canonical_action(t: str | Column) -> Column:
    """Browse action type lower-cased and trimmed; ``click`` means ``clicks``.

    Anything that is not then one of clicks, carts or orders becomes NULL.
    """
    v = F.lower(F.trim(col_of(t)))
    v = F.when(v == F.lit("click"), F.lit("clicks")).otherwise(v)
    return F.when(v.isin(*ACTION_TYPES), v)


def text_bool(c: str | Column) -> Column:
    """Text ``true``/``false`` (any case, surrounding space) to 1/0; other text NULL."""
    v = F.lower(F.trim(col_of(c).cast("string")))
    return F.when(v == "true", F.lit(1)).when(v == "false", F.lit(0)).cast("int")


def split_int_tags(c: str | Column) -> Column:
    """Distinct integer tags of space-separated text; NULL text gives an empty array."""
    parts = F.split(F.trim(col_of(c)), r"\s+")
    ints = F.transform(F.filter(parts, lambda x: x != ""), lambda x: x.cast("int"))
    return F.coalesce(F.array_distinct(F.filter(ints, lambda x: x.isNotNull())),
                      F.array().cast("array<int>"))


def sample_skew(n: Column, m2: Column, m3: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from the count and central moment sums.

    ``m2`` and ``m3`` are sums of squared and cubed deviations; needs n >= 3.
    """
    n = n.cast("double")
    g1 = F.try_divide(m3 / n, F.pow(m2 / n, 1.5))
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_excess_kurtosis(n: Column, m2: Column, m4: Column) -> Column:
    """Bias-corrected excess kurtosis (the pandas definition); needs n >= 4."""
    n = n.cast("double")
    g2 = F.try_divide(m4 / n, F.pow(m2 / n, 2)) - 3
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


# ---- further scalar helpers -------------------------------------------------

def compose_key(*cols: str | Column, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[col_of(c).cast("string") for c in cols])


def pad_id(c: str | Column, width: int) -> Column:
    return F.lpad(col_of(c).cast("string"), width, "0")


def keyword_count(text: str | Column, term: str) -> Column:
    """Occurrences of a literal term in text."""
    return F.regexp_count(col_of(text), F.lit(re_escape(term)))


def re_escape(term: str) -> str:
    import re
    return re.escape(term)


def clean_measure(c: str | Column, kind: str) -> Column:
    """Numbers from text: ``number`` strips units, ``range`` takes a midpoint,
    ``feet_inches`` turns 6-2 into metres, ``clock`` turns mm:ss into seconds."""
    x = col_of(c).cast("string")
    if kind == "number":
        return F.regexp_extract(x, r"(-?\d+(?:\.\d+)?)", 1).try_cast("double")
    if kind == "range":
        a = F.regexp_extract(x, r"(-?\d+(?:\.\d+)?)\D+(-?\d+(?:\.\d+)?)", 1).try_cast("double")
        b = F.regexp_extract(x, r"(-?\d+(?:\.\d+)?)\D+(-?\d+(?:\.\d+)?)", 2).try_cast("double")
        return (a + b) / 2
    if kind == "feet_inches":
        ft = F.regexp_extract(x, r"^(\d+)-(\d+)$", 1).try_cast("double")
        inch = F.regexp_extract(x, r"^(\d+)-(\d+)$", 2).try_cast("double")
        return (ft * 12 + inch) * F.lit(0.0254)
    if kind == "clock":
        m = F.regexp_extract(x, r"^(\d+):(\d+)", 1).try_cast("double")
        s = F.regexp_extract(x, r"^(\d+):(\d+)", 2).try_cast("double")
        return m * 60 + s
    raise ValueError(kind)


def composition_count(c: str | Column, role: str) -> Column:
    """From text such as '2 RB, 1 TE', the count given for one role (0 if absent)."""
    parts = F.split(col_of(c), r",\s*")
    hits = F.filter(parts, lambda p: F.trim(p).endswith(" " + role))
    return F.aggregate(hits, F.lit(0), lambda a, p: a + F.split(F.trim(p), " ")[0].try_cast("int"))


def parse_time(c: str | Column, fmt: str) -> Column:
    return F.try_to_timestamp(col_of(c), F.lit(fmt))


def calendar_parts(ts: str | Column) -> dict:
    t = col_of(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "weekday": F.weekday(t),
            "hour": F.hour(t), "friday_evening": (F.weekday(t) == 4) & (F.hour(t) > 17)}


def relative_days(c: str | Column, anchor: str | Column) -> Column:
    return F.datediff(col_of(c), col_of(anchor))


def period_index(d: str | Column, origin: str, days: int = 7) -> Column:
    return F.floor(F.datediff(col_of(d), F.lit(origin).cast("date")) / days).cast("int")


def right_closed_bucket(c: str | Column, edges: list) -> Column:
    """Index of the right-closed bin (e_{i-1}, e_i] holding the value: edges strictly below it."""
    x = col_of(c)
    return sum((x > F.lit(e)).cast("int") for e in edges)


def signed_pow(c: str | Column, p: float) -> Column:
    x = col_of(c)
    return F.signum(x) * F.pow(F.abs(x), p)


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(c)))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_of(c), F.lit(lo)), F.lit(hi))


def distinct_recent_first(c: str | Column) -> Column:
    """Distinct elements of a time-ordered list, most recent first."""
    return F.array_distinct(F.reverse(col_of(c)))


def count_map(c: str | Column) -> Column:
    """Value-to-count map of an array column."""
    arr = col_of(c)
    return F.map_from_entries(F.transform(F.array_distinct(arr), lambda v: F.struct(
        v.alias("key"), F.size(F.filter(arr, lambda x: x == v)).alias("value"))))
