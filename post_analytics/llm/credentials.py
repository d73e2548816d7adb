"""Credentials left in texts: candidates by shape, false positives removed by a random forest.

Every long run of letters, digits and base-64 signs is a candidate, and so is every
value, however short, that is assigned to a credential's name. The forest judges it
by its length, how its characters follow each other, how much of it is made of the
corpus's frequent words, where the text comes from, and the words beside it. It
learns from labelled findings; :func:`label_by_format` labels those whose format or
setting leaves no doubt. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
# Words that announce a credential; an author is none.
NAMING = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth(?!or(?!i)))"

# A credential's name with the sign that assigns a value to it, up to the value.
_ASSIGNS = NAMING + r"[\w.\-]{0,40}[\"'\]]{0,2}\s?(?:=>|:=|={1,3}|:)\s?"
# A value in quotes ends with them, another one at a separator or the next parameter of an address.
# Addresses are no values: what they hold is searched like other text.
_ASSIGNED = (
    rf"(?!\w+://|[=:>])(?:(?<={_ASSIGNS}[\"'])(?=[^\s\"']*[\p{{L}}\p{{N}}])[^\s\"']+"
    rf"|(?<={_ASSIGNS})(?=[^\s\"']*[\p{{L}}\p{{N}}])[^\s\"'`,;<>(){{}}\[\]]+?(?=[\s\"'`,;<>(){{}}\[\]]|&[\w.\-]+=|\z))"
)
# In "words before<newline>token": what stands before each value of the token, and the value.
_PIECES = rf"(?s)\G(?:[^\n]*+\n)?+(.*?)((?<=[=:>\"'\s]){_ASSIGNED}|{CANDIDATE})"

_NUMBERS = ["length", "turns", "digits", "upper", "vowels", "distinct", "covered", "assigned", "named"]
_WORDS = ["before", "after", "place"]


def frequent_words(docs: DataFrame, count: int = 300, text: str = "text") -> list[str]:
    """The ``count`` most frequent words of 3 to 12 letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")).alias("word"))
    ranked = words.filter(F.col("word").rlike(r"^\p{L}{3,12}$")).groupBy("word").count()
    return [row["word"] for row in ranked.orderBy(F.desc("count"), "word").limit(count).collect()]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate in every text: ``doc_id``, ``token`` (its place among the text's tokens), ``value``, ``before``, ``after``, ``place``.

    A token may hold several. ``before`` also holds what precedes the value within its own
    token, such as ``password=``, back to the value before it. A null text has no candidates;
    a null path counts as empty.
    """
    tokens = F.split(F.col("text"), r"\s+")
    around = F.transform(
        "tokens",
        lambda t, i: F.struct(
            i.alias("token"),
            t.alias("said"),
            F.concat_ws(" ", F.get("tokens", i - 2), F.get("tokens", i - 1)).alias("left"),
            F.coalesce(F.get("tokens", i + 1), F.lit("")).alias("after"),
        ),
    )
    assigns = F.col("text").rlike(_ASSIGNS)
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("place"),
    ).filter(F.col("text").rlike(CANDIDATE) | assigns)
    found = texts.select("doc_id", "place", tokens.alias("tokens")).select("doc_id", "place", F.inline(around))
    whole = F.concat("left", F.lit("\n"), "said")
    found = found.filter(F.col("said").rlike(CANDIDATE) | whole.rlike(_ASSIGNS))
    gaps, values = (F.regexp_extract_all(whole, F.lit(_PIECES), F.lit(group)) for group in (1, 2))
    found = found.select("doc_id", "place", "token", "left", "after", gaps.alias("gaps"), values.alias("values"))
    # A long name is a value too: where only signs part two values, the first may name the second.
    own = F.transform(
        "values",
        lambda value, i: F.struct(
            value.alias("value"),
            F.when(i == 0, F.concat("left", F.lit(" "), F.get("gaps", i)))
            .when(F.get("gaps", i).rlike(r"\p{L}"), F.get("gaps", i))
            .otherwise(F.concat(F.get("values", i - 1), F.get("gaps", i)))
            .alias("before"),
        ),
    )
    found = found.select("doc_id", "place", "token", "after", F.inline(own))
    return found.select("doc_id", "token", "value", F.trim(F.right("before", F.lit(200))).alias("before"), "after", "place")


def _share(value: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{kept}]", "")) / F.length(value)


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the columns that the forest judges by."""
    value, lower = F.col("value"), F.lower("value")
    # Changes between letters and digits, or between cases, from one character to the next.
    turns = F.regexp_count(value, F.lit(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"\b\B"
    last = F.lower(F.regexp_extract("before", r"(\p{L}*)[^\p{L}]*$", 1))
    return findings.withColumns(
        {
            "length": F.length(value).cast("double"),
            "turns": turns / F.length(value),
            "digits": _share(value, "0-9"),
            "upper": _share(value, "A-Z"),
            "vowels": _share(lower, "aeiou"),
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "covered": 1 - F.length(F.regexp_replace(lower, words, "")) / F.length(value),
            "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
            "named": F.col("before").rlike(NAMING).cast("double"),
            "before": last,
            "after": F.lower(F.regexp_extract("after", r"(\p{L}*)", 1)),
        }
    )


def format_label() -> Column:
    """1 for a provider's fixed format and for a random-looking value assigned to a credential's name, 0 for a value
    of letters alone with no such name before it and for words that stand for no value, else null."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    named = F.col("before").rlike(NAMING)
    fixed = F.col("value").rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$")
    empty = F.col("value").rlike(r"(?i)^(?:null|none|nil|true|false|undefined)$")
    plain = F.col("value").rlike(r"^[A-Za-z]+$") & ~named
    return F.when(fixed | (mixed & named), 1.0).when(plain | empty, 0.0)


def label_by_format(findings: DataFrame) -> DataFrame:
    """The findings whose :func:`format_label` leaves no doubt, with it as ``label``."""
    return findings.withColumn("label", format_label()).filter("label IS NOT NULL")


def train_forest(labelled: DataFrame, dictionary: list[str], rows: int = 20_000, seed: int = 1) -> PipelineModel | None:
    """Fit the forest to a sample of about ``rows`` labelled findings, half of each label where there are enough.

    None where only one label occurs, or none: there is nothing to tell apart.
    """
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    luck = F.pmod(F.xxhash64("value", "doc_id", "token"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("label") == 1, rows / 2 / sizes[1.0]).otherwise(rows / 2 / sizes[0.0])
    sample = describe(labelled.filter(luck < share), dictionary)
    hasher = FeatureHasher(inputCols=[*_NUMBERS, *_WORDS], outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed, labelCol="label", featuresCol="features")
    return Pipeline(stages=[hasher, forest]).fit(sample)


def judge(
    findings: DataFrame, model: PipelineModel | None, dictionary: list[str], threshold: float = 0.5
) -> DataFrame:
    """Every finding with the forest's verdict: ``doc_id``, ``token``, ``value``, ``probability``, ``is_credential``.

    Without a model, findings are judged by their format alone, and doubtful ones are no credentials.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    if model is None:
        scored, likely = findings, F.coalesce(format_label(), F.lit(0.0))
    else:
        scored, likely = model.transform(describe(findings, dictionary)), vector_to_array("probability")[1]
    return scored.select(
        "doc_id", "token", "value", likely.alias("probability"), (likely >= threshold).alias("is_credential")
    )
