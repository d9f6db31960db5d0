"""Finding credentials in documents, with a random forest that sorts out false positives.

Long runs of letters and digits are candidates, and so is whatever is quoted or assigned
after a credential's name. Each gets figures about its length,
its changes between kinds of characters, the dictionary words in it, the path or
address that it may be part of, and the words before it. A forest trained from
labelled findings then says how likely each candidate is a real secret.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightrank.llm.line_dedup import with_value
from sightrank.llm.staging import ROW_ID, staged, with_row_id

#: A candidate: at least 16 characters of the alphabets that keys are written in, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
#: What a credential is called right before its value.
CREDENTIAL = r"(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key|apikey)"
#: The text up to a value after such a name, the name with all that leads to the value, and the value:
#: all between quotes, or else up to white space, a closing mark or an address's next parameter.
#: Each match begins where the last one ended, so that the text is read only once.
NAMED_VALUE = (
    r"(?is)\G(.*?)(" + CREDENTIAL + r"[\"']?(?:\s*(?::=|=>|[=:])\s*[\"']?|\s+[\"']))"
    r"((?<=\")[^\r\n]+?(?<!\\)(?=\")|(?<=')[^\r\n]+?(?<!\\)(?=')|[^\s\"']+?(?=&\w+=|[.,;)}\]]*(?:[\s\"'<]|\z)))"
)
#: Formats that only credentials have: issuers' prefixes, and values assigned to a credential's name.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abpr]-|^sk_live_|^AIza[A-Za-z0-9_-]{35}$"
ASSIGNED = r"(?i)" + CREDENTIAL + r"[\"']?\s*(:=|=>|[=:])\s*[\"']?$"
#: Values that stand for a credential without being one: gaps to fill in, masks, empty values and code.
PLACEHOLDER = (
    r"(?i)^[<{\[$%]|^(?:none|null|nil|true|false|undefined|n/a|tbd|todo)$"
    r"|^(?:your|my|some|example|sample|dummy|change.?me)(?![a-z])|[x*.#_-]{3,}$|[(\[{]$|\w[(\[]|^[a-z_]+(?:\.[a-z_]+)+$"
)
#: Documents that must have a word before it counts as one of the dictionary.
DICTIONARY_DOCUMENTS = 3
#: Labelled findings that the forest learns from, about.
SAMPLE = 20_000
#: What the forest sees. Whether a value was assigned to a credential's name isn't among it, as that
#: makes the labels where nobody has given any.
FEATURES = ["length", "digits", "changes", "distinct", "symbols", "dictionary", "path", "prose"]


def _named_values(text: str) -> Column:
    """Values after a credential's name: an array of word, last_word, candidate, around and before."""
    gaps, names, values = (F.regexp_extract_all(text, F.lit(NAMED_VALUE), F.lit(i)) for i in (1, 2, 3))

    def spaces(x: Column) -> Column:
        return F.regexp_count(x, F.lit(r"\s+"))

    def numbered(found: Column) -> Column:
        # White space never runs on from one part into the next, so its runs add up to the word's number.
        def add(done: Column, x: Column) -> Column:
            word = done["word"] + spaces(x["gap"]) + spaces(x["name"])
            last = word + spaces(x["value"])
            value = F.struct(
                word.alias("word"),
                last.alias("last_word"),
                x["value"].alias("candidate"),
                x["value"].alias("around"),
                x["name"].alias("before"),
            )
            return F.struct(last.alias("word"), F.concat(done["values"], F.array(value)).alias("values"))

        kind = "array<struct<word:int,last_word:int,candidate:string,around:string,before:string>>"
        start = F.struct(F.lit(0).alias("word"), F.array().cast(kind).alias("values"))
        return F.aggregate(found, start, add, lambda done: done["values"])

    return numbered(F.arrays_zip(gaps.alias("gap"), names.alias("name"), values.alias("value")))


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its surroundings: doc_id, word (its number in the text), candidate, around, before.

    ``around`` is the run of characters without white space that holds the candidate,
    ``before`` the two words ahead of it and what stands before it in its own. For a
    value after a credential's name, they are the value and that name. A run that is
    only a part of such a value isn't a candidate of its own.
    """
    named = F.when(F.col("text").rlike(NAMED_VALUE), _named_values("text"))
    columns = ["doc_id", "word", "candidate", "around", "before"]
    values = docs.select("doc_id", F.explode(named).alias("v")).select("doc_id", "v.*")
    # Values that are runs themselves are found among the runs.
    values = values.where(~F.col("candidate").rlike(f"^(?:{CANDIDATE})$")).select(*columns)

    def holds(value: Column) -> Column:
        return (
            F.col("word").between(value["word"], value["last_word"])
            & value["candidate"].contains(F.col("candidate"))
            & (value["candidate"] != F.col("candidate"))
        )

    runs = _long_runs(docs.withColumn("named", named))
    return runs.where(~F.coalesce(F.exists("named", holds), F.lit(False))).select(*columns).union(values)


def _long_runs(docs: DataFrame) -> DataFrame:
    """Candidates by their characters alone, with the column named of their document."""

    def with_neighbours(words: Column) -> Column:
        none = F.array(F.lit(""))
        return F.arrays_zip(
            words.alias("around"), F.concat(none, words).alias("one"), F.concat(none, none, words).alias("two")
        )

    words = with_value(F.split("text", r"\s+"), with_neighbours)
    numbered = F.transform(words, lambda w, i: F.struct(i.alias("word"), w["around"], w["one"], w["two"]))
    found = F.filter(numbered, lambda w: w["around"].rlike(CANDIDATE))
    return (
        docs.where(F.col("text").rlike(CANDIDATE))
        .select("doc_id", "named", F.explode(found).alias("w"))
        .select("doc_id", "named", "w.*", F.explode(F.regexp_extract_all("w.around", F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
        .withColumn("before", F.concat_ws(" ", "two", "one", F.expr("substring_index(around, candidate, 1)")))
    )


def dictionary_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Those letter runs of the candidates that are words of the corpus, counted over all documents."""
    parts = found.select(F.explode(_letter_runs("candidate")).alias("part")).distinct()
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("part"))
    counted = words.join(staged(parts, "candidate-parts"), "part").groupBy("part").count()
    return counted.where(F.col("count") >= DICTIONARY_DOCUMENTS).select("part")


def _letter_runs(text: str) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z]+"), lambda x: F.length(x) >= 3)


def described(docs: DataFrame) -> DataFrame:
    """All candidates of ``docs`` with the figures that the forest works on."""
    found = staged(with_row_id(candidates(docs)), "candidates")
    known = staged(dictionary_words(docs, found), "dictionary")
    covered = (
        found.select(ROW_ID, F.explode(_letter_runs("candidate")).alias("part"))
        .join(known, "part")
        .groupBy(ROW_ID)
        .agg(F.sum(F.length("part")).alias("covered"))
    )
    text, length = F.col("candidate"), F.length("candidate")
    # One letter for each kind of character, then one for each stretch of a kind.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    stretches = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    return found.join(covered, ROW_ID, "left").select(
        *found.columns,
        length.cast("double").alias("length"),
        (F.length(F.regexp_replace(text, "[^0-9]", "")) / length).alias("digits"),
        ((stretches - 1) / length).alias("changes"),
        (F.size(F.array_distinct(F.split(text, ""))) / F.least(length, F.lit(64))).alias("distinct"),
        (F.length(F.regexp_replace(text, r"[\p{L}\p{N}]", "")) / length).alias("symbols"),
        (F.coalesce("covered", F.lit(0)) / length).alias("dictionary"),
        F.length(F.regexp_replace("around", r"[^/.@\\]", "")).cast("double").alias("path"),
        (F.length(F.regexp_replace("before", r"[^\p{Ll} ]", "")) / F.greatest(F.length("before"), F.lit(1))).alias("prose"),
    )


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Findings whose format settles the matter, as a start where nobody has labelled any.

    label is 1 for issued keys. It is 0 for plain numbers, such as those of cards, for
    dictionary words, and for placeholders and code. Of the others it is 1 for those
    assigned to a credential's name.
    """
    plain = F.col("candidate").rlike("^[0-9_/+-]+$") | (F.col("dictionary") > 0.5) | F.col("candidate").rlike(PLACEHOLDER)
    label = F.when(F.col("candidate").rlike(ISSUED), 1.0).when(plain, 0.0).when(F.col("before").rlike(ASSIGNED), 1.0)
    return found.withColumn("label", label).where("label IS NOT NULL")


def scored(found: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``found`` (from ``described``) with score, the forest's probability of a real secret.

    ``labelled`` has the same columns and label (0 or 1). The forest learns from a random
    sample of about ``sample`` of them. If they don't hold both labels, their mean is the
    score of all, or 0.5 without any.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = labelled.select("label", *FEATURES)
    count, mean = labelled.agg(F.count("label"), F.avg("label")).first()
    if not count or mean in (0, 1):
        return found.withColumn("score", F.lit(0.5 if mean is None else float(mean)))
    taken = staged(labelled.sample(min(1.0, sample / count), seed=7), "labelled-findings")
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=7)
    model = forest.fit(assembler.transform(taken))
    chances = model.transform(assembler.transform(found))
    return chances.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """Credentials in ``docs`` (doc_id, text): doc_id, word, candidate and score.

    Without ``labelled`` findings, those labelled by their format serve to train. Null
    and empty texts hold none; repeated rows are reported again.
    """
    found = staged(described(docs), "findings")
    result = scored(found, labelled_by_format(found) if labelled is None else labelled)
    return result.where(F.col("score") >= least_score).select("doc_id", "word", "candidate", "score")
