"""Personal data in text: labelers vote on candidate spans, and a classifier decides.

Everything runs on built-in column functions. Only counts of vote patterns, a few
thousand at most, come to the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.text import match_spans
from foldline.sources.sinks import stage_table

KINDS = ("email", "ip", "card", "phone")
#: Exact forms. Possessive repeats and the look-behinds keep long runs of one character linear.
#: Runs of fewer than 12 digits can't be cards and are passed over as a whole.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other ways to write the same; these never decide alone.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,64}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]{1,64}){1,4}",
    "phone": r"(?<![0-9+.(-])(?<!\+[0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
#: What the form labeler expects of these: a plain top-level domain, and brackets or one kind of sign between digits.
LOOSE_FORM = {
    "email": r"(?i)[^a-z][a-z]{2,}$",
    "phone": r"^(?:\([0-9]{3}\)[\x20-]|[0-9]{3}([.-])(?=[0-9]{3}\1))[0-9]{3}[.-][0-9]{4}$",
}
#: A cheap test that a text can hold a form at all.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
#: Gazetteer: common top-level domains, card number beginnings, and calling codes.
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\+(?:1|33|34|39|4[0-9]|52|61|81|86|91)(?![0-9]{12})",
    "ip": r"^(?!0|127\.|22[4-9]|2[3-5][0-9]\.).",
}
#: Gazetteer of loose spans: the same domains, and numbers that North American area codes and exchanges can have.
LOOSE_KNOWN = {
    "email": r"(?i)(?:\.|dot[\])])\x20?(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "phone": r"^\(?[2-9](?!11)[0-8][0-9]\)?[\x20.-][2-9]",
}
#: Words just before a span that speak for its kind, and some that speak against any.
CUES = {
    "email": r"(?i)(?:e-?mail|mail|write|contact|correo|courriel)\W{0,3}$",
    "ip": r"(?i)(?:\bip|address|host|server|adresse)\W{0,3}$",
    "card": r"(?i)(?:card|visa|credit|carte|karte|tarjeta)\W{0,3}(?:no\.?|number)?\W{0,3}$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|telefon|t[eé]l[eé]fono?)\W{0,3}$",
}
AGAINST = r"(?i)(?:version|\bv|isbn|order|invoice|section|chapter|page|ticket|item|id)\W{0,3}$"
VOTERS = ("form", "gazetteer", "context")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def holds(kind: str, match: Column) -> Column:
    """Whether a match of a kind's form is valid."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _candidates(text: Column, kind: int) -> Column:
    name = KINDS[kind]

    def voted(spans: Column, exact: bool) -> Column:
        def vote(s):
            before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
            form, known = (holds(name, s["match"]), KNOWN) if exact else (s["match"].rlike(LOOSE_FORM[name]), LOOSE_KNOWN)
            return F.struct(
                s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(exact).alias("exact"),
                F.when(form, 1).otherwise(0).alias("form"), F.when(s["match"].rlike(known[name]), 1).otherwise(0).alias("gazetteer"),
                F.when(before.rlike(CUES[name]), 1).when(before.rlike(AGAINST), 0).alias("context"))
        return F.transform(spans, vote)

    none = F.array().cast("array<struct<start:int,kind:int,end:int,exact:boolean,form:int,gazetteer:int,context:int>>")
    found = F.when(text.rlike(NEEDS[name]), voted(match_spans(text, FORMS[name]), True)).otherwise(none)
    if name in LOOSE:
        found = F.concat(found, F.when(text.rlike(LOOSE[name]), voted(match_spans(text, LOOSE[name]), False)).otherwise(none))
    return found


def reliabilities(patterns: dict[tuple, int], rounds: int = 200) -> tuple[dict, dict]:
    """Expectation-maximisation over vote patterns ``(kind, votes...)`` and their counts.

    Returns how often each voter says yes to true and to false spans, and the chance
    that a span of each pattern is true. Voters may abstain (null). Priors hold the
    voters better than chance, which tells true from false without any labels.
    """
    rate = {(v, truth): 0.8 if truth else 0.2 for v in range(len(VOTERS)) for truth in (True, False)}
    share = dict.fromkeys((p[0] for p in patterns), 0.5)
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        new = {}
        for kind, *votes in patterns:
            odds = log(share[kind] / (1 - share[kind]))
            for v, vote in enumerate(votes):
                if vote is not None:
                    yes, no = rate[v, True], rate[v, False]
                    odds += log(yes / no) if vote else log((1 - yes) / (1 - no))
            new[kind, *votes] = 1 / (1 + exp(-odds))
        if chance and max(abs(new[p] - chance[p]) for p in new) < 1e-9:
            break
        chance = new
        for kind in share:
            own = [(n, chance[p]) for p, n in patterns.items() if p[0] == kind]
            share[kind] = (1 + sum(n * c for n, c in own)) / (2 + sum(n for n, _ in own))
        for v in range(len(VOTERS)):
            for truth in (True, False):
                own = [(n * (chance[p] if truth else 1 - chance[p]), p[v + 1]) for p, n in patterns.items() if p[v + 1] is not None]
                rate[v, truth] = ((8 if truth else 2) + sum(w for w, vote in own if vote)) / (10 + sum(w for w, _ in own))
    return rate, chance


def _features(pattern: tuple) -> list[float]:
    """One for each kind, then a yes and a no for each voter."""
    return [float(pattern[0] == k) for k in range(len(KINDS))] + [float(v == vote) for v in pattern[1:] for vote in (1, 0)]


def train_classifier(patterns: dict[tuple, int], chance: dict[tuple, float], rounds: int = 2000) -> list[float]:
    """Weights of a logistic span classifier, fitted to the aggregated votes; each pattern weighs by the root of its count."""
    rows = [(_features(p), n ** 0.5, chance[p]) for p, n in patterns.items()]
    weights = [0.0] * (len(KINDS) + 2 * len(VOTERS))
    total = sum(n for _, n, _ in rows) or 1
    for _ in range(rounds):
        step = [-1e-3 * w for w in weights]
        for x, n, truth in rows:
            miss = n / total * (truth - 1 / (1 + exp(-sum(w * f for w, f in zip(weights, x)))))
            step = [s + miss * f for s, f in zip(step, x)]
        weights = [w + 2 * s for w, s in zip(weights, step)]
    return weights


def find_private(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, spans``, an array of ``start, kind, end, base``.

    ``kind`` is a position in :data:`KINDS`; positions are code points, ends
    exclusive, and spans come in order. ``base`` spans have an exact form and are
    always kept; further ones need the classifier's approval and overlap no base
    span. Null and empty texts have no spans. Repeated rows stay.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = stage_table(own.select("doc_id", F.concat(*(_candidates(F.col("text"), k) for k in range(len(KINDS)))).alias("found")), "private-candidates")
    counts = found.select(F.explode("found").alias("s")).groupBy("s.kind", *(f"s.{v}" for v in VOTERS)).count().collect()  # at most 4 * 27 patterns
    patterns = {tuple(r)[:-1]: r["count"] for r in counts}
    weights = train_classifier(patterns, reliabilities(patterns)[1])

    def approved(s: Column) -> Column:
        score = F.element_at(F.array(*map(F.lit, weights[:len(KINDS)])), s["kind"] + 1)
        for v, name in enumerate(VOTERS):
            yes, no = weights[len(KINDS) + 2 * v:][:2]
            score = score + F.when(s[name] == 1, yes).when(s[name] == 0, no).otherwise(0.0)
        return score > 0

    # An exact span with a broken form stays out: the vote only adds other ways to write a kind.
    base = F.filter("found", lambda s: s["exact"] & (s["form"] == 1))
    more = F.filter("found", lambda s: ~s["exact"] & approved(s) & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select("doc_id", F.transform(F.array_sort(F.concat(base, more)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["exact"].alias("base"))).alias("spans"))
