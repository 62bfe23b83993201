"""Score text quality by a sparse set of rules over text statistics.

A small random forest on labelled texts supplies the rules: every path from a root
to a node is a conjunction of bounds on statistics. A logistic regression with an L1
penalty weighs them and leaves most at zero. The rest compiles to one Spark column,
so scoring needs no Python and each rule can be read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns counted in a text; all are then divided by its words or characters.
PER_CHARACTER = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "stops": r"[.,]",
    "marks": r"[^\p{L}\p{N}\s.,]",
}
PER_WORD = {
    "lines": r"\n",
    "bars": r"\|",
    "repeats": r"(?<!\S)(\S{1,40}) \1(?!\S)",
    "long_words": r"\S{16}",
    "short_words": r"(?<!\S)\S{1,3}(?!\S)",
}


@dataclass(frozen=True)
class Rule:
    """``weight`` counts if every (statistic, is above, bound) holds."""

    weight: float
    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, stats: str) -> Column:
        held = F.lit(True)
        for name, above, bound in self.bounds:
            value = F.col(f"{stats}.{name}")
            held = held & (value > bound if above else value <= bound)
        return held


@dataclass(frozen=True)
class QualityRules:
    bias: float
    rules: tuple[Rule, ...]


def text_statistics(text: str) -> Column:
    """A struct of doubles; NULL counts as the empty text."""
    t = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(t, F.lit(pattern)).cast("double")
    length, words = F.length(t).cast("double"), count(r"\S+")
    shares = [(count(p) / F.greatest(length, F.lit(1.0))).alias(n) for n, p in PER_CHARACTER.items()]
    shares += [(count(p) / F.greatest(words, F.lit(1.0))).alias(n) for n, p in PER_WORD.items()]
    return F.struct(words.alias("words"), (length / F.greatest(words, F.lit(1.0))).alias("word_length"), *shares)


def _paths(node, names: list[str], above: tuple = ()) -> set[tuple]:
    """The conjunction that leads to each node below the root of a fitted tree."""
    found = {above} if above else set()
    if node.subtreeDepth() > 0:
        name, bound = names[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), names, (*above, (name, False, bound)))
        found |= _paths(node.rightChild(), names, (*above, (name, True, bound)))
    return found


class NoLabels(ValueError):
    """There is no labelled document to learn from."""


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    most_labels: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002,
) -> QualityRules:
    """Learn from the documents that ``labels`` marks 0 or 1; other values are left out.

    The fit takes about ``most_labels`` labels at most, chosen by a hash of the key, so
    they are few enough to send to every task. With one label only, every text gets
    the same score, a little short of that label. Raises ValueError if no labelled
    document is left. Labels that contradict each other both count.
    """
    marks = labels.select(key, F.col(label).cast("double").alias("label")).where(F.col("label").isin(0, 1)).distinct()
    share = 1_000_000 * min(1.0, most_labels / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share)
    rows = docs.select(key, text).join(F.broadcast(marks), key).select("label", text_statistics(text).alias("stats"))
    names = rows.schema["stats"].dataType.names
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("label", "stats", "stats.*")).cache()
    good, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not total:
        raise NoLabels("no labelled documents to learn from")
    if good in (0, total):
        rows.unpersist()
        return QualityRules(math.log((good + 1) / (total - good + 1)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="sqrt").fit(rows)
    paths = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in forest.trees)))
    held = [Rule(1.0, p).column("stats").cast("double").alias(f"r{i}") for i, p in enumerate(paths)]
    cases = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="features").transform(rows.select("label", *held))
    fit = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(cases.select("label", "features"))
    rows.unpersist()
    weights = zip(fit.coefficients.toArray().tolist(), paths)
    return QualityRules(float(fit.intercept), tuple(Rule(w, p) for w, p in weights if w))


def with_quality(docs: DataFrame, known: QualityRules, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``into`` (replacing a column of that name),
    higher for better text. NULL and empty texts are scored as texts without words."""
    docs = docs.withColumn("_stats", text_statistics(text))
    total = F.lit(known.bias)
    for rule in known.rules:
        total = total + F.when(rule.column("_stats"), F.lit(rule.weight)).otherwise(0.0)
    return docs.withColumn(into, 1 / (1 + F.exp(-total))).drop("_stats")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones. Without any
    label every text scores one half."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    try:
        known = learn_quality(docs.where("NOT held_out"), labels)
    except NoLabels:
        known = QualityRules(0.0, ())
    scored = with_quality(docs, known, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
