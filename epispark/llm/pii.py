"""Personal data in texts: wide generators, then boosted trees that select.

Patterns propose spans, also wrong and overlapping ones. Spans of a well-known
format that pass its own test (ranges, digit counts, check digit) always
count. Boosted trees judge all other proposals by their format and by the
characters around them; a threshold calibrated on unseen proposals decides.
The trees are applied as column expressions, so that each text is read once
and nothing leaves its row or Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.session import run_dir
from epispark.sources.sinks import write_table
from epispark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
MAX_TRAINING_DOCUMENTS = 20_000
#: Probabilities are told apart in steps this fine when a threshold is set.
STEPS = 50

# Possessive forms of the formats: the same matches, but no stack or second
# look at long runs. \G lets a match start right after the one before it.
_MAIL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
#: Texts without a match of the kind's trigger are not searched for it.
TRIGGERS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]", "secret": "[A-Za-z0-9+/_-]{20}"}
#: Other ways to write an address or number, with their triggers. They never count by themselves; the trees judge them.
WIDE = {
    "email": (rf"(?i)(?<![{_MAIL}])[{_MAIL}]++(?:\x20?[(\[{{]\x20?at\x20?[)\]}}]\x20?|\x20at\x20)[a-z0-9-]++(?:(?:\.|\x20?[(\[{{]\x20?dot\x20?[)\]}}]\x20?|\x20dot\x20)[a-z0-9-]++)++",
              r"(?i)[(\[{\x20]at[)\]}\x20]"),
    "ip": (r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{0,4})(?![0-9A-Za-z:])", ":[0-9A-Fa-f]{0,4}:"),
    "phone": (r"(?<![0-9A-Za-z+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{0,2}[0-9]{2,5}){1,5}+(?![0-9A-Za-z])", "[0-9]{2}[)\\x20./-]{0,3}[0-9]{2}"),
}
#: Among the other ways, the forms that hardly anything else has.
FORMED = {
    "email": r"(?i)[(\[{]\x20?at\x20?[)\]}].*[a-z]{2}$",
    "ip": r"^(?=.*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?!.*::.*::)(?=.*::)(?:[0-9A-Fa-f]{1,4}:|:){2,7}[0-9A-Fa-f.]{1,15})$",
    "phone": r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$|^\(0[0-9]{1,4}\)[\x20/-]?[0-9][0-9\x20-]{5,10}$",
}
#: Shorter proposals are parts of something else, whatever stands before them.
LEAST_NAMED = 8
#: Words that name private data right before it.
NAMED = r"(?i)(token|key|secret|passw|pwd|tel|phone|mobil|card|mail|konto|iban)[^\r\n]{0,6}$"


def _total(lengths: Column, n: Column) -> Column:
    return F.aggregate(F.slice(lengths, F.lit(1), n), F.lit(0), lambda a, b: a + b)


def _matches(text: Column, kind: str, pattern: str, trigger: str, wide: bool) -> Column:
    """Matches of a kind's pattern with their start, in code points, and surroundings."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def spans(parts: Column) -> Column:
        gap, match = F.transform(parts["gaps"], F.length), F.transform(parts["found"], F.length)
        return F.transform(parts["found"], lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(wide).alias("wide"), (_total(gap, i + 1) + _total(match, i)).alias("start"), m.alias("value"),
            F.right(F.element_at(parts["gaps"], i + 1), F.lit(24)).alias("before"),
            F.left(F.element_at(parts["gaps"], i + 2), F.lit(1)).alias("after")))

    # One element, so that the texts are matched once and not for every use.
    once = F.flatten(F.transform(F.array(F.struct(found.alias("found"), gaps.alias("gaps"))), spans))
    return F.when(F.regexp_like(text, F.lit(trigger)), once)


def proposals(text: Column) -> Column:
    """All proposed spans of a text: kind, wide, start, value, before and after."""
    base = [_matches(text, kind, PATTERNS[kind], TRIGGERS[kind], False) for kind in KINDS]
    return F.flatten(F.array_compact(F.array(*base, *[_matches(text, kind, *found, True) for kind, found in WIDE.items()])))


def is_formed(span: Column) -> Column:
    """Whether a span of ``WIDE`` has one of the forms that hardly anything else has."""
    formed = F.lit(False)
    for kind, pattern in FORMED.items():
        formed = F.when(span["kind"] == kind, F.regexp_like(span["value"], F.lit(pattern))).otherwise(formed)
    return span["wide"] & formed


def is_valid(span: Column) -> Column:
    """Whether a span passes the test of its kind's format."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    parts = F.transform(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    n = F.length(digits)
    return (F.when(span["wide"], False).when(span["kind"] == "email", True).when(span["kind"] == "ip", small)
            .when(span["kind"] == "card", n.between(14, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", n.between(10, 15)).otherwise(False))


FEATURES = ("kind", "length", "digits", "capitals", "letters", "signs", "switches", "numbers", "last_number", "dots", "colons", "brackets", "quoted",
            "assigned", "spaced")


def features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed span, as numbers."""
    value = span["value"]

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, ""))

    length, last = F.length(value), F.right(span["before"], F.lit(1))
    columns = {
        "kind": F.array_position(F.lit(list(KINDS)), span["kind"]), "length": length,
        "digits": count("[^0-9]") / length, "capitals": count("[^A-Z]") / length, "letters": count("[^A-Za-z]") / length,
        "signs": count("[A-Za-z0-9]") / length, "switches": F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])", -1)),
        "numbers": F.size(F.split(value, "[^0-9]+", -1)), "last_number": F.length(F.regexp_extract(value, "[0-9]*$", 0)),
        "dots": count("[^.]"), "colons": count("[^:]"), "brackets": count(r"[^(){}\[\]]"), "quoted": last.isin('"', "'") & (span["after"] == last),
        "assigned": F.regexp_like(span["before"], F.lit("[=:][\\s\"']*$")), "spaced": F.regexp_like(last, F.lit("^\\s?$")),
    }
    return {name: F.coalesce(columns[name].cast("double"), F.lit(0.0)) for name in FEATURES}


@dataclass
class SpanTrees:
    """Boosted trees over span features, and the least probability to accept for each kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def probability(self, named: dict[str, Column]) -> Column:
        columns = list(named.values())

        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(columns[feature] <= limit, walk(left)).otherwise(walk(right))

        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            margin = margin + walk(tree) * weight
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, kind_of: Column, named: dict[str, Column]) -> Column:
        """Whether the trees add a span that is not valid by itself, by its ``features``."""
        if not self.thresholds:
            return F.lit(False)
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(kind_of == kind, threshold).otherwise(least)
        return self.probability(named) >= least


def _tree(node) -> tuple | float:
    """A fitted tree's nodes as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _described(docs: DataFrame) -> DataFrame:
    """Proposed spans of ``docs``: kind (``of``), valid, private and their features.

    A proposal counts as private when its format is valid or hardly anything
    else has it, or when the words before it name it so. The trees see neither
    these tests nor those words.
    """
    span = F.col("span")
    named = F.regexp_like(span["before"], F.lit(NAMED)) & (F.length(span["value"]) >= LEAST_NAMED)
    spans = docs.select(F.explode(proposals(F.col("text"))).alias("span"))
    return spans.select(span["kind"].alias("of"), is_valid(span).alias("valid"), (is_valid(span) | is_formed(span) | named).cast("double").alias("private"),
                        *[c.alias(n) for n, c in features(span).items()])


def fit_spans(docs: DataFrame, out_dir: str, max_documents: int = MAX_TRAINING_DOCUMENTS, precision: float = 0.97) -> SpanTrees:
    """Fits the trees on proposals from about ``max_documents`` documents at most.

    All other documents, a quarter of the table at least, set each kind's
    threshold: the least probability from which on the ``precision`` share of
    their proposals is private, those with a valid format left out. Without
    both outcomes nothing is added to the valid spans.
    """
    share = min(0.75, max_documents / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    seen = write_table(_described(docs.filter(chosen)), f"{out_dir}/proposals")
    if seen.select("private").distinct().count() < 2:
        return SpanTrees()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen.coalesce(2))
    fitted = GBTClassifier(labelCol="private", maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(vectors)
    model = SpanTrees([_tree(t._call_java("rootNode")) for t in fitted.trees], list(fitted.treeWeights))
    judged = _described(docs.filter(~chosen)).filter("NOT valid")
    step = F.floor(model.probability({n: F.col(n) for n in FEATURES}) * STEPS).alias("step")
    # A row for each kind and step at most.
    steps = judged.groupBy("of", step).agg(F.sum("private").alias("private"), F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    for kind in KINDS:
        right = n = 0.0
        for row in (r for r in steps if r["of"] == kind):
            right, n = right + row["private"], n + row["n"]
            if right / n >= precision:
                model.thresholds[kind] = row["step"] / STEPS
    return model


def private_spans(text: Column, model: SpanTrees) -> Column:
    """Private spans of a text in order: kind, start, end (exclusive, in code
    points) and valid. Spans that only the trees accept neither overlap valid ones
    nor lie within longer ones."""
    order = F.lit(list(KINDS))

    def finished(x: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("order"), x["kind"].alias("kind"),
                        (x["start"] + F.length(x["value"])).alias("end"), x["valid"].alias("valid"))

    def described(x: Column) -> Column:
        # Stored with the span, so that every node of every tree reads them and none works them out.
        named = F.struct(*[c.alias(n) for n, c in features(x).items()])
        return F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["value"].alias("value"), is_valid(x).alias("valid"), named.alias("features"))

    def judged(x: Column) -> Column:
        accepted = model.accepts(x["kind"], {n: x["features"][n] for n in FEATURES})
        return F.struct(*[x[n].alias(n) for n in ("kind", "start", "value", "valid")], (x["valid"] | accepted).alias("keep"))

    def split(kept: Column) -> Column:
        sure = F.filter(kept, lambda x: x["valid"])
        more = F.filter(kept, lambda x: ~x["valid"] & ~F.exists(sure, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
                        & ~F.exists(kept, lambda k: (k["start"] <= x["start"]) & (x["end"] <= k["end"]) & (k["end"] - k["start"] > x["end"] - x["start"])))
        return F.concat(sure, more)

    kept = F.transform(F.filter(F.transform(F.transform(proposals(text), described), judged), lambda x: x["keep"]), finished)
    return F.array_sort(F.flatten(F.transform(F.array(kept), split)))


def find_private(docs: DataFrame, model: SpanTrees) -> DataFrame:
    """``docs`` with a column ``spans`` of its texts' private spans.

    Null and empty texts have none. Every input row stays one row with all of
    its columns; a column that is already called ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("spans", private_spans(text, model))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each private span replaced by its kind in brackets;
    overlapping spans are replaced together, under the first one's kind."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["done"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.when(span["start"] >= state["at"], marked).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    cut = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def _joined(spans: Column, keep: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(F.filter(spans, keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the private data in every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_private(docs, fit_spans(docs, run_dir(spark, "private_data"))).select("doc_id", "spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["valid"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_joined(F.col("spans"), lambda s: s["valid"]), 256).alias("base_sha256"),
                        _joined(F.col("spans"), lambda s: F.lit(True)).alias("spans"))
