"""Find personal data: strict formats, and candidates selected by boosted trees.

E-mail addresses, IP addresses, card and phone numbers in their strict formats are
always found.  High-recall patterns also propose looser candidates, such as a phone
number without its country code or an address with "(at)".  Boosted trees learn
from the corpus which formats and surroundings real data has.  Their positive
examples are strict matches and, in the same surroundings, what these become in a
looser format.  A threshold, set on candidates that the trees didn't learn from,
admits further candidates only at a high precision.

All work on the texts is done with SQL functions.  The trees become a SQL
expression, so that scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichlab.llm.tables import read
from enrichlab.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the guards at the start keep the time linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?+(?:@|\(at\)|\[at\])\x20?+[A-Za-z0-9-]++(?:\x20?+(?:\.|\(dot\)|\[dot\])[A-Za-z0-9\x20-]?+[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9])++",
}
FEATURES = (
    "digits", "size", "separators", "plus", "parentheses", "dots", "at", "checksum", "cue", "glued",
)
#: How a strict match is written loosely: what is replaced, and by what.
LOOSER = {"email": [("@", " (at) "), ("@", "(at)"), ("@", " [at] ")], "phone": [(r"^\+(?:[17]|[2-9][0-9])[\x20.-]*", "")]}
PRECISION = 0.99


def spans(text: Column, pattern: str) -> Column:
    """All leftmost matches that don't overlap, as (start, end, value), counted in characters."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    kind = "struct<at:int,spans:array<struct<start:int,end:int,value:string>>>"
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)").alias("spans")).cast(kind)

    def add(done: Column, x: Column) -> Column:
        at = done["at"] + F.length(x["between"])
        end = at + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(
            F.struct(at.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans")).cast(kind)

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("between")))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of card numbers."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        "card": digits.between(12, 19) & F.when(digits.between(12, 19), _luhn(value)).otherwise(False),
        "phone": digits.between(9, 15),
    }[kind]


def _checked(kind: str):
    return lambda x: _valid(kind, x["value"])


def find_strict(docs: DataFrame) -> DataFrame:
    """`docs` with an array column of valid strict matches for each kind."""
    has_digit = F.col("text").rlike("[0-9]")
    return docs.withColumns({
        kind: F.when(F.contains("text", F.lit("@")) if kind == "email" else has_digit,
                     F.filter(spans(F.col("text"), pattern), _checked(kind)))
        for kind, pattern in PATTERNS.items()
    }).withColumns({kind: F.coalesce(kind, F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")) for kind in KINDS})


def _overlaps(x: Column) -> Column:
    strict = F.concat(*KINDS)
    return F.exists(strict, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))


def _candidate(x: Column) -> Column:
    value = x["value"]
    digits = F.length(_digits(value))
    before = F.substring(F.col("text"), F.greatest(x["start"] - 19, F.lit(1)), F.least(x["start"], F.lit(20)))
    after = F.substring(F.col("text"), x["end"] + 1, F.lit(1))
    at = value.rlike(r"@|[(\[]at[)\]]")
    features = {
        "digits": digits, "size": F.length(value), "separators": F.length(F.regexp_replace(value, r"[^\x20.-]", "")),
        "plus": F.startswith(value, F.lit("+")), "parentheses": F.contains(value, F.lit("(")),
        "dots": F.length(F.regexp_replace(value, r"[^.]", "")), "at": at,
        "checksum": F.when(digits.between(12, 19), _luhn(value)).otherwise(False),
        "cue": before.rlike(r"(?i)\b(tel|phone|fax|call|mail|contact|card|host|addr)"), "glued": before.rlike(r"[\w=/]$") | after.rlike(r"[\w=/]"),
    }
    kind = F.when(at, "email").when(digits >= 12, "card").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").otherwise("phone")
    return F.struct(kind.alias("kind"), x["start"].alias("start"), x["end"].alias("end"), _overlaps(x).cast("double").alias("label"),
                    *[features[f].cast("double").alias(f) for f in FEATURES])


def propose(found: DataFrame) -> DataFrame:
    """Loose candidates with their features, next to the strict matches of `find_strict`."""
    loose = F.concat(*[
        F.coalesce(F.when(condition, spans(F.col("text"), LOOSE[name])), F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)"))
        for name, condition in (("address", F.col("text").rlike(r"@|[(\[]at[)\]]")), ("number", F.col("text").rlike("[0-9]")))
    ])
    likely = F.filter(loose, lambda x: (F.length(_digits(x["value"])) >= 7) | x["value"].rlike(r"@|[(\[]at[)\]]"))
    return found.withColumn("candidates", F.transform(likely, _candidate))


def loosened(found: DataFrame) -> DataFrame:
    """Strict matches of `find_strict` in looser formats, each with its surroundings as a text of its own."""

    def rewrite(kind: str, pattern: str, new: str):
        def run(x: Column) -> Column:
            before = F.substring(F.col("text"), F.greatest(x["start"] - 19, F.lit(1)), F.least(x["start"], F.lit(20)))
            value = F.regexp_replace(x["value"], pattern, new)
            span = F.struct(F.length(before).alias("start"), (F.length(before) + F.length(value)).alias("end"), value.alias("value"))
            return F.struct(F.concat(before, value, F.substring(F.col("text"), x["end"] + 1, F.lit(20))).alias("text"), F.lit(kind).alias("kind"), span.alias("span"))

        return run

    made = F.concat(*[F.transform(kind, rewrite(kind, *how)) for kind, ways in LOOSER.items() for how in ways])
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    return found.select("doc_id", F.explode(made).alias("x")).select(
        "doc_id", "x.text", *[F.when(F.col("x.kind") == kind, F.array("x.span")).otherwise(none).alias(kind) for kind in KINDS])


@dataclass
class CandidateModel:
    """Boosted trees over candidates: nested (feature, threshold, left, right) or a leaf's value, and their weights."""

    trees: list
    weights: list[float]
    threshold: float

    def probability(self, x: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(x[feature] <= threshold, walk(left)).otherwise(walk(right))

        score = sum((walk(tree) * weight for tree, weight in zip(self.trees, self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * score))


def _nodes(node):
    if node.numDescendants() == 0:
        return float(node.prediction())
    return FEATURES[node.split().featureIndex()], float(node.split().threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit_candidates(found: DataFrame, precision: float = PRECISION) -> CandidateModel | None:
    """Learn from all candidates which hold personal data; None if all or none of them do."""
    aside = (F.pmod(F.xxhash64("doc_id", "x.start"), F.lit(4)) == 0).alias("aside")
    seen = [
        propose(texts).select("doc_id", F.explode("candidates").alias("x")).select(aside, "x.label", *[f"x.{f}" for f in FEATURES])
        # Of rewritten texts, only the rewritten match is an example.
        .where(F.lit(kept) | (F.col("label") == 1))
        for texts, kept in ((found, True), (loosened(found), False))
    ]
    # Candidates with the same features count as one example with their number as its weight.
    sample = seen[0].union(seen[1]).groupBy("aside", "label", *FEATURES).agg(F.count("*").cast("double").alias("weight")).checkpoint()
    learnt = sample.where("NOT aside")
    if learnt.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learnt).select("features", "label", "weight")
    fitted = GBTClassifier(maxIter=10, maxDepth=3, seed=7, weightCol="weight").fit(rows)
    model = CandidateModel([_nodes(t._java_obj.rootNode()) for t in fitted.trees], list(fitted.treeWeights), 2.0)
    aside = (
        sample.where("aside").select(F.struct(*FEATURES).alias("x"), "label", "weight")
        .select(model.probability(F.col("x")).alias("p"), "label", "weight")
        .groupBy("p").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
        .orderBy(F.desc("p")).collect()
    )
    right = count = 0
    for row in aside:
        right, count = right + row["right"], count + row["all"]
        if right < precision * count:
            break
        model.threshold = row["p"]
    return model


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns the columns of `docs` with one array of strict matches for each kind
    (`email`, `ip`, `card`, `phone`: start, end and value) and `added`, the selected
    candidates that overlap none of them (kind, start and end); these take the place
    of columns of the same name.  Ends are exclusive, in characters.  A null text has
    no matches.  Repeated rows keep their rows.
    """
    checkpoint_root(docs.sparkSession)
    found = find_strict(docs)
    proposed = propose(found)
    model = fit_candidates(found)
    if model is None:
        chosen = F.filter("candidates", lambda x: F.lit(False))
    else:
        chosen = F.filter("candidates", lambda x: (x["label"] == 0) & (model.probability(x) >= model.threshold))
    added = F.transform(chosen, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return proposed.withColumn("added", added).drop("candidates")


def _listed(entries: Column) -> Column:
    """`kind:start:end` of all entries by start, then by kind as listed."""
    return F.array_join(F.transform(F.array_sort(entries), lambda x: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _of_kind(kind: str):
    return lambda x: x["kind"] == kind


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def entry(kind: Column):
        return lambda x: F.struct(x["start"].alias("start"), kind.alias("kind"), x["end"].alias("end"))

    strict = F.concat(*[F.transform(kind, entry(F.lit(i))) for i, kind in enumerate(KINDS)])
    added = F.concat(*[F.transform(F.filter("added", _of_kind(kind)), entry(F.lit(i))) for i, kind in enumerate(KINDS)])
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.concat(strict, added)).alias("spans"),
    )
