"""Secret scanning with a random forest that removes false findings, in DataFrame operations only.

A finding is a long run of key characters with a digit.  What tells a credential from an order
number or a checksum is its length, how its characters alternate, how much of it dictionary words
cover, the path it stands in and the words around it.  A random forest learns this from labelled
findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

BLANKS = r"[ \t\x0B\f\r]+"
# A whole run of key characters with a digit; looking for the digit only where a run starts takes linear time.
LONG_VALUE = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}"
# What a secret's name introduces may be shorter and have no digit.
SECRET_NAME = r"(?i:secret|token|passw|pwd|api_?key|credential)[A-Za-z_]{0,16}[\x22']?"
CANDIDATE = rf"(?<={SECRET_NAME}[=:][\x22']?)[A-Za-z0-9_+/=-]{{8,}}|{LONG_VALUE}"
NAMING = r"(?i)(secret|token|passw|pwd|api|auth|credential|private|access|key)"
REFERRING = r"(?i)(commit|sha|md5|hash|digest|checksum|order|invoice|isbn|serial|number|id)$"
TESTING = r"(?i)(test|example|sample|fixture|mock|docs?)(/|\b|_)"
TRAINING_ROWS = 20_000
FEATURES = ["length", "letters", "digits", "capitals", "changes", "hex_only", "covered", "path_depth", "test_path", "assigned", "quoted",
            "named", "referred"]


def findings(docs: DataFrame, path: Column) -> DataFrame:
    """``(doc_id, line_no, word_no, value_no, path, value, before, word, after)`` of each candidate.

    A word without blanks can hold many values, as in minified files.  ``word`` is a value with the
    text up to its neighbours in the word; ``before`` and ``after`` are the words around, and empty
    on a side where the value has a neighbour.  A secret's name, the sign after it and its value are one word.
    """
    lines = docs.select("doc_id", path.alias("path"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(f"[0-9]|{SECRET_NAME} *[=:]"))
    words = lines.select("doc_id", "path", "line_no", F.split(F.regexp_replace("line", f"({SECRET_NAME}) *([=:]) *", "$1$2"), BLANKS).alias("words"))
    near = F.transform("words", lambda w, i: F.struct(i.alias("word_no"), w.alias("word")))
    hits = F.filter(near, lambda x: x["word"].rlike(CANDIDATE))

    def around(x: Column) -> Column:
        at = x["word_no"]
        before = F.concat_ws(" ", F.get("words", at - 2), F.get("words", at - 1))
        return F.struct(at.alias("word_no"), x["word"].alias("word"), before.alias("before"), F.coalesce(F.get("words", at + 1), F.lit("")).alias("after"))

    hit = words.select("doc_id", "path", "line_no", F.explode(F.transform(hits, around)).alias("hit"))
    values = F.regexp_extract_all("hit.word", F.lit(CANDIDATE), F.lit(0))
    split = hit.select("doc_id", "path", "line_no", "hit.*", values.alias("values"), F.split("hit.word", CANDIDATE, -1).alias("gaps"))
    each = F.arrays_zip(F.col("values").alias("value"), F.col("gaps").alias("left"), F.expr("slice(gaps, 2, size(values))").alias("right"),
                        F.array("before").alias("before"), F.reverse(F.concat(F.array("after"), F.array_repeat(F.lit(""), F.size("values") - 1))).alias("after"))
    return (split.select("doc_id", "line_no", "word_no", "path", F.posexplode(each).alias("value_no", "v")).where("v.value is not null")
            .select("doc_id", "line_no", "word_no", "value_no", "path", "v.value", F.coalesce("v.before", F.lit("")).alias("before"),
                    F.concat("v.left", "v.value", "v.right").alias("word"), "v.after"))


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs, each a number; ``covered`` is the share of a value that dictionary words of it make up."""
    parts = found.select("value").distinct().select("value", F.explode(F.array_distinct(F.split(F.lower("value"), "[^a-z]+"))).alias("part"))
    words = dictionary.select(F.lower("word").alias("part")).where(F.length("part") >= 3).distinct()
    covered = parts.join(words, "part").groupBy("value").agg(F.sum(F.length("part")).alias("in_words"))
    length = F.length("value")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace("value", pattern, "")) / length

    name = F.regexp_extract("value", "^(.*=)[^=]", 1)  # as in token=...
    label = F.concat_ws(" ", "before", F.concat(F.expr("substring_index(word, value, 1)"), name))
    path = F.coalesce(F.col("path"), F.lit(""))
    flags = {"hex_only": F.col("value").rlike("^[0-9a-f]+$"), "test_path": path.rlike(TESTING), "assigned": label.rlike("[=:]"),
             "quoted": F.col("word").rlike("[\"'`]"), "named": label.rlike(NAMING), "referred": F.regexp_replace(label, r"[^A-Za-z]+$", "").rlike(REFERRING)}
    changes = F.regexp_count("value", F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"))
    numbers = {"length": F.least(length, F.lit(1000)), "letters": share("[^A-Za-z]"), "digits": share("[^0-9]"), "capitals": share("[^A-Z]"),
               "changes": changes / length, "covered": F.least(F.coalesce("in_words", F.lit(0)) / length, F.lit(1.0)),
               "path_depth": F.length(F.regexp_replace(path, "[^/]", ""))}
    return (found.join(covered, "value", "left")
            .withColumn("features", F.struct(*[numbers.get(f, flags.get(f)).cast("double").alias(f) for f in FEATURES])).drop("in_words"))


def fit_forest(labelled: DataFrame, dictionary: DataFrame, trees: int = 30, depth: int = 8, seed: int = 1) -> PipelineModel | None:
    """Train the forest on at most ``TRAINING_ROWS`` findings with a ``label`` of 1 (secret) or 0; None if only one kind is labelled."""
    order = F.xxhash64("value", "before", "word")
    sample = with_features(labelled.where("label in (0, 1)").orderBy(order, "label").limit(TRAINING_ROWS), dictionary)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label", featuresCol="inputs")
    rows = materialize(sample.select("features.*", F.col("label").cast("double").alias("label"), order.alias("order")).orderBy("order"),
                       "training-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="inputs"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, path: Column, labelled: DataFrame, dictionary: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, line_no, word_no, value_no, n_chars, probability, secret)`` for each finding; its value is not repeated.

    Unless both kinds of findings are labelled, nothing can be ruled out: every finding is taken for a secret, with
    a null probability.  Lines, words and the values of a word are counted from 0.  Null and empty texts have no findings, a null path counts as
    empty, and repeated rows return theirs again.
    """
    model = fit_forest(labelled, dictionary)
    found = findings(docs, path)
    if model is None:
        return found.select("doc_id", "line_no", "word_no", "value_no", F.length("value").alias("n_chars"),
                            F.lit(None).cast("double").alias("probability"), F.lit(True).alias("secret"))
    scored = model.transform(with_features(found, dictionary)
                             .select("doc_id", "line_no", "word_no", "value_no", F.length("value").alias("n_chars"), "features.*"))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return (scored.select("doc_id", "line_no", "word_no", "value_no", "n_chars", probability.alias("p"))
            .select("doc_id", "line_no", "word_no", "value_no", "n_chars", F.col("p").alias("probability"), (F.col("p") >= threshold).alias("secret")))
