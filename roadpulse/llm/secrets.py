"""Secret scan: candidates from every text, judged by a random forest trained on labelled findings.

Any run of 16 characters or more in a word with digits may be a credential, and so may whatever follows
a password, secret or token name with = or :, however short and of whatever characters. The forest looks
at its length, at how its characters change kind, at how much of it common words cover, at the path of
the text and at the words beside it, which tells keys from checksums, identifiers and numbers.
Everything runs on DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
DICTIONARY_WORDS = 400
TREES, DEPTH = 40, 8
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|apikey|auth|credential|private|access.?key)"
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|checksum|digest|hash|uuid|guid|order|card|invoice|phone|isbn|id)\b"
SPACE = r"[\x20\x09-\x0D]+"
RUN = r"[A-Za-z0-9+/_=.-]"
#: `NAME=` before a value. A name has at most two groups of digits, which tells it from a random value with padding.
NAME = r"[A-Za-z_.-]++[0-9]*+[A-Za-z_.-]*+[0-9]*+[A-Za-z_.-]*+=(?!=|$)"
#: The name of a credential, then = or : and what may stand between that and the value. Bounded, for use in a lookbehind.
LABEL_NAME = r"(?i:secret|token|passw|passphrase|pwd|api.?key|auth(?!or)|credential|private.?key|access.?key)[A-Za-z0-9_.\]-]{0,30}[\"'`*]?"
LABEL = LABEL_NAME + r"[=:]{1,2}>?(?:[\"']|[`*]{1,2})?"
AFTER_LABEL = rf"(?<=[=:>\"'`*])(?<={LABEL})"
#: A labelled value ends with its quotes; without quotes, at the next name with = or :, at the next long run of a list, or before closing marks of the word.
LABELLED = (rf"{AFTER_LABEL}(?:(?<=\")[^\"]+|(?<=')[^']+|(?<![\"'])(?![\"'=:>]|[\[{{(]+[\"'])"
            rf"[^\"']+?(?=[,;)}}\]]*\z|[&,;][\"']?[A-Za-z0-9_.\[\]-]+[\"']?[=:]|[,;]{RUN}{{{LEAST_LENGTH}}}|[\"']))")
#: Text up to a labelled value or to a run of enough characters and the names in front of it, then the value.
PIECE = rf"(.*?(?:{AFTER_LABEL}|(?<!{RUN})(?={RUN}{{{LEAST_LENGTH}}})(?:{NAME}){{0,4}}+))({LABELLED}|(?!{AFTER_LABEL}){RUN}+)"


def common_words(documents: DataFrame) -> list[str]:
    """The most frequent words of 3 to 12 letters over all texts, most frequent first."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counted = words.where(F.length("word").between(3, 12)).groupBy("word").count()
    return [row.word for row in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def candidates(documents: DataFrame) -> DataFrame:
    """Possible credentials: all columns but text, with position, candidate, before and after.

    A word can hold several, as in JSON without spaces; each has the text since the one before it, and
    if that names nothing, also the text before the first.
    """
    others = [c for c in documents.columns if c != "text"]
    word = lambda i: F.coalesce(F.get("_words", i), F.lit(""))

    def label(w: Column, i: Column) -> Column:
        """The name and = or : that stand in the words before, as in `token = value`."""
        last = word(i - 1)
        near = F.when(last.rlike(r"^[=:]+>?[\"'`*]*$"), F.concat(word(i - 2), last)).when(last.rlike(r"[=:]>?[\"'`*]*$") | w.rlike("^[=:]"), last)
        return F.coalesce(F.regexp_extract(near, rf"(?:{LABEL}|{LABEL_NAME})$", 0), F.lit(""))

    def may_hold(w: Column, i: Column) -> Column:
        run = (F.length(w) >= LEAST_LENGTH) & w.rlike(r"[0-9]") & w.rlike(f"{RUN}{{{LEAST_LENGTH}}}")
        return F.when(run, i).when(F.col("_labels") & F.concat(label(w, i), w).rlike(LABEL + "."), i)

    split = documents.withColumns({"_words": F.split("text", SPACE), "_labels": F.col("text").rlike(LABEL_NAME + r"[\x20\x09-\x0D]*[=:]")})
    found = F.filter(F.transform("_words", may_hold), lambda i: i.isNotNull())
    at = F.col("position")
    pieces = (split.select(*others, "_words", F.explode(found).alias("position"))
              .select(*others, "position", label(word(at), at).alias("_label"), word(at).alias("_word"),
                      F.concat_ws(" ", word(at - 3), word(at - 2), word(at - 1)).alias("_earlier"), word(at + 1).alias("after"))
              .withColumn("_text", F.concat("_label", "_word"))
              .withColumns({"_leads": F.regexp_extract_all("_text", F.lit(PIECE), F.lit(1)), "_values": F.regexp_extract_all("_text", F.lit(PIECE), F.lit(2))})
              .withColumn("_last", F.slice(F.concat(F.array(F.lit("")), "_values"), F.lit(1), F.size("_values"))))
    first = F.substr(F.get("_leads", F.lit(0)), F.length("_label") + 1)
    rows = pieces.select(*others, "position", "after", "_earlier", first.alias("_first"), F.posexplode(F.arrays_zip("_leads", "_values", "_last")).alias("_turn", "_piece"))
    lead = F.col("_piece._leads")
    before = (F.when(F.col("_turn") == 0, F.concat_ws(" ", "_earlier", "_first")).when(lead.rlike(r"\p{L}"), lead)
              .when(lead.rlike("^[\"']?[=:]"), F.concat("_piece._last", lead)).otherwise(F.concat_ws(" ", "_earlier", "_first", lead)))
    return rows.select(*others, "position", F.col("_piece._values").alias("candidate"), before.alias("before"), "after")


def features(found: DataFrame, dictionary: list[str]) -> tuple[DataFrame, list[str]]:
    """Add the numbers that the forest looks at; returns their names too."""
    word, size = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(word, F.lit(pattern)) / size
    covered = F.length(F.regexp_replace(F.lower(word), "|".join(sorted(dictionary, key=len, reverse=True)) or "$^", ""))
    path = F.lower(F.coalesce("path", F.lit("")))
    columns = {
        "f_length": size.cast("double"), "f_digits": share("[0-9]"), "f_upper": share("[A-Z]"), "f_marks": share("[^A-Za-z0-9]"),
        "f_kind_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"), "f_case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "f_hexadecimal": word.rlike("^[0-9a-f]+$|^[0-9A-F]+$").cast("double"), "f_different": F.size(F.array_distinct(F.split(word, ""))) / size,
        "f_dictionary": 1 - covered / size, "f_secret_before": F.col("before").rlike(SECRET_WORDS).cast("double"),
        "f_harmless_before": F.col("before").rlike(HARMLESS_WORDS).cast("double"), "f_assigned": F.col("before").rlike("[=:][ \"']*$").cast("double"),
        "f_quoted": F.col("before").rlike("[\"']$").cast("double"), "f_after_operator": F.col("after").rlike("^[=:+/-]").cast("double"),
        "f_path_config": path.rlike(r"(env|conf|ini|ya?ml|json|properties|secret)").cast("double"), "f_path_test": path.rlike("(test|example|doc|readme)").cast("double"),
    }
    return found.withColumns({name: F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in columns.items()}), list(columns)


def train_secret_forest(findings: DataFrame, dictionary: list[str]) -> PipelineModel:
    """Train on labelled findings: candidate, before, after, path and secret (boolean)."""
    rows, names = features(findings.where("candidate is not null and secret is not null"), dictionary)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, labelCol="label", featuresCol="vector")
    steps = [VectorAssembler(inputCols=names, outputCol="vector"), forest]
    return Pipeline(stages=steps).fit(rows.withColumn("label", F.col("secret").cast("double")))


def find_secrets(documents: DataFrame, forest: PipelineModel, dictionary: list[str]) -> DataFrame:
    """Scan documents (doc_id, path, text) and judge every candidate.

    Returns doc_id, path, position (of the word in the text), masked (its first and last characters),
    length, score and secret (score of 0.5 or more). Null and empty texts have no candidates; ids and
    paths may be missing or repeat.
    """
    rows, _ = features(candidates(documents.select("doc_id", "path", "text")), dictionary)
    score: Column = F.get(vector_to_array("probability"), F.lit(1))
    return forest.transform(rows).select(
        "doc_id", "path", "position", F.concat(F.left("candidate", F.lit(4)), F.lit("…"), F.right("candidate", F.lit(2))).alias("masked"),
        F.length("candidate").alias("length"), score.alias("score"), (score >= 0.5).alias("secret"))
