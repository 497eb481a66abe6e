"""Find personal data by fixed patterns, and more of it by labelers that vote.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by pattern.
Further candidates, such as local phone numbers and secrets, are judged by labelers: their shape
(a pattern), cue words near them (a gazetteer) and the signs around them (context). Expectation
maximisation estimates from the agreement of the votes how reliable each labeler is, and a
classifier trained on its verdicts decides about each span. All texts are worked on by SQL
expressions; only the table of vote patterns, at most 3 * 16 rows, reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In groups that repeat, possessive quantifiers keep long runs from being tried again and again.
_LOCAL, _DOMAIN = "A-Za-z0-9._%+-", "A-Za-z0-9-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_DOMAIN}]++(?:\.[{_DOMAIN}]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: 13 to 19 digits with single spaces or dashes between them, and no further digit on either side.
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?+[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$"

KINDS = ("email", "ip", "card", "phone", "secret")
#: Candidates for the vote: kind and pattern.
CANDIDATES = (
    ("phone", r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])"),
    ("secret", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}+=*+(?![A-Za-z0-9+/_-])"),
)
CUES = {
    "phone": ("phone", "tel", "call", "fax", "mobile", "telefon", "anruf", "appel", "llame"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "apikey", "key", "credential"),
}
_AROUND = 24  # characters before a candidate in which labelers look


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _luhn(number: Column) -> Column:
    """Whether a card number's check digit is right; separators are skipped."""
    digits = F.reverse(F.regexp_replace(number, "[ -]", ""))
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    values = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """Where each match lies: the texts between the matches give the positions."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def step(done: Column, pair: Column) -> Column:
        gap, value = pair["gap"], pair["value"]
        start = done["at"] + F.length(gap)
        end = start + F.length(value)
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(_AROUND)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), begin, step, lambda d: d["spans"])).otherwise(none)


def _find(docs: DataFrame, text: str) -> DataFrame:
    """docs with base (spans by pattern) and open (candidates that overlap none of them)."""
    all_of = lambda pattern, sign: F.when(F.contains(F.col(text), F.lit(sign)), F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(F.array().cast("array<string>"))
    patterns = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, ""), "phone": (PHONE, "+")} | {f"open_{k}": (p, "") for k, p in CANDIDATES}
    docs = docs.withColumns({f"_{k}": all_of(p, sign) for k, (p, sign) in patterns.items()})
    docs = docs.withColumns({f"_{k}": _spans(F.col(text), F.col(f"_{k}"), p, k.removeprefix("open_")) for k, (p, _) in patterns.items()})
    right = {"email": lambda s: F.lit(True), "ip": lambda s: s["value"].rlike(_IP_PARTS), "card": lambda s: _luhn(s["value"]), "phone": lambda s: _digits(s["value"]).between(9, 15)}
    base = F.concat(*(F.filter(f"_{k}", ok) for k, ok in right.items()))
    docs = docs.withColumn("_base", base).withColumn("_open", F.concat(*(F.col(f"_open_{k}") for k, _ in CANDIDATES)))
    free = F.filter("_open", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return docs.withColumn("_open", free).drop(*(f"_{k}" for k in patterns))


def _votes(span: Column) -> list[Column]:
    """1 for personal data, 0 against: shape, cue words, the signs just before, and mixed characters."""
    before, value, phone = F.lower(span["before"]), span["value"], span["kind"] == "phone"
    cue = F.when(phone, before.rlike("|".join(CUES["phone"]))).otherwise(before.rlike("|".join(CUES["secret"])))
    shape = F.when(phone, value.rlike(r"^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$")).otherwise(value.rlike("^[0-9a-f]+$|^[A-Za-z]+_[A-Za-z0-9]+$"))
    signs = F.when(phone, before.rlike(r"[:=] ?$")).otherwise(before.rlike("[:=] ?[\"']?$"))
    mixed = F.when(phone, _digits(value) == 10).otherwise(value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z]"))
    return [v.cast("int") for v in (shape, cue, signs, mixed)]


def _reliability(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern means personal data, by expectation maximisation.

    It starts from a majority vote. Each labeler has a rate of right votes for either answer.
    """
    sure = {votes: 0.05 + 0.9 * sum(votes) / len(votes) for votes, _ in counts}
    for _ in range(rounds):
        yes = sum(n * sure[v] for v, n in counts)
        no = sum(n * (1 - sure[v]) for v, n in counts)
        hit = [(1 + sum(n * sure[v] * v[k] for v, n in counts)) / (2 + yes) for k in range(len(counts[0][0]))]
        slip = [(1 + sum(n * (1 - sure[v]) * v[k] for v, n in counts)) / (2 + no) for k in range(len(counts[0][0]))]
        for v, _ in counts:
            odds = math.log((yes + 1) / (no + 1)) + sum(math.log((h if x else 1 - h) / (s if x else 1 - s)) for x, h, s in zip(v, hit, slip, strict=True))
            sure[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return sure


def train_span_classifier(found: DataFrame) -> dict[str, tuple[float, list[float]]]:
    """For each kind of candidate in found: the intercept and the weight of each vote."""
    spans = found.select(F.explode("_open").alias("s")).select(F.col("s.kind").alias("kind"), F.array(*_votes(F.col("s"))).alias("votes"))
    table = spans.groupBy("kind", "votes").count().collect()
    models = {}
    for kind in sorted({r["kind"] for r in table}):
        counts = sorted((tuple(r["votes"]), r["count"]) for r in table if r["kind"] == kind)
        sure = _reliability(counts)
        rows = [(float(label), n * (p if label else 1 - p), Vectors.dense(v)) for v, n in counts for p in [sure[v]] for label in (0, 1)]
        fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(found.sparkSession.createDataFrame(rows, ["label", "weight", "features"]))
        models[kind] = (fitted.intercept, [float(w) for w in fitted.coefficients])
    return models


def find_personal_data(docs: DataFrame, threshold: float = 0.9, text_col: str = "text") -> DataFrame:
    """docs with the columns _base and _spans: by pattern only, and with the spans the vote adds.

    Spans are structs of kind, start and end (in characters, end exclusive), ordered by kind and start.
    Null and empty texts have none. Candidates never overlap spans found by pattern.
    """
    found = _find(docs, text_col)
    models = train_span_classifier(found.select("_open"))

    def wanted(span: Column) -> Column:
        yes = F.lit(False)
        for kind, (intercept, weights) in models.items():
            odds = sum((v * w for v, w in zip(_votes(span), weights, strict=True)), F.lit(intercept))
            yes = yes | ((span["kind"] == kind) & (odds > math.log(threshold / (1 - threshold))))
        return yes

    both = F.concat("_base", F.filter("_open", wanted))
    ordered = F.concat(*(F.array_sort(F.transform(of_kind(both, k), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))) for k in KINDS))
    return found.withColumn("_spans", F.coalesce(ordered, F.array().cast("array<struct<kind:string,start:int,end:int>>"))).drop("_open")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with each span of personal data replaced by its kind in angle brackets; all columns stay.

    Null and empty texts stay as they are.
    """
    names = docs.columns
    # Columns get plain names meanwhile, so that none clashes with an inner one.
    plain, text_col = docs.toDF(*(f"column{k}" for k in range(len(names)))), f"column{names.index(text_col)}"
    found = find_personal_data(plain, text_col=text_col)
    text = F.col(text_col)
    order = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        # Spans of two patterns may overlap: then only what lies behind the earlier one is replaced.
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["end"] > done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], kept, mark).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(order, begin, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("_spans") > 0, clean).otherwise(text)).select(*plain.columns).toDF(*names)
