"""Text features for the has-media classifiers, as Spark ML stages.

Both classifiers start from the same tokens: text lower-cased and split at
each single white-space character (space, tab, line feed, vertical tab,
form feed, carriage return), trailing empty tokens dropped. Null text is
treated as empty text by a SQL stage inside the pipeline, so a saved model
handles it on any input, batch or stream.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, StringIndexer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from post_analytics.operators.word_vectors import WordVectorModel, WordVectors

TEXT_FILLED = "text_filled"
TOKENS = "words"
TERM_BUCKETS = 262144


def fill_text_stage(text: str = "text") -> SQLTransformer:
    """Pipeline stage adding ``text_filled``: the text, or the empty string when null."""
    return SQLTransformer(statement=f"SELECT *, coalesce({text}, '') AS {TEXT_FILLED} FROM __THIS__")


def tokenizer_stage() -> Tokenizer:
    """Pipeline stage splitting lower-cased ``text_filled`` at single white-space characters."""
    return Tokenizer(inputCol=TEXT_FILLED, outputCol=TOKENS)


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the token list of each row's text."""
    tokens = tokenizer_stage().transform(fill_text_stage(text).transform(df))
    return tokens.drop(TEXT_FILLED).withColumnRenamed(TOKENS, out)


def hashing_tf_stage(num_features: int = TERM_BUCKETS, out: str = "features") -> HashingTF:
    """Term counts (not presence) in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=TOKENS, outputCol=out, numFeatures=num_features, binary=False)


def term_vector_stats(df: DataFrame, vector: str = "features") -> DataFrame:
    """``n_terms`` (sum of the vector) and ``n_buckets`` (non-zero buckets) of sparse term vectors.

    Reads the sparse representation directly instead of expanding each
    vector to all of its buckets.
    """
    raw = F.unwrap_udt(vector)
    return df.withColumns(
        {
            "n_terms": F.aggregate(raw.values, F.lit(0.0), lambda acc, x: acc + x).cast("long"),
            "n_buckets": F.size(raw.indices).cast("int"),
        }
    )


def fit_word_vectors(df: DataFrame, text: str = "text", **params) -> WordVectorModel:
    """Fit word vectors on the tokens of ``df``; ``params`` are those of :class:`WordVectors`.

    The same seed and rows give the same vectors however the input is stored.
    """
    tokens = tokenizer_stage().transform(fill_text_stage(text).transform(df.select(text)))
    return WordVectors(tokens=TOKENS, **params).fit(tokens)


def word_vector_table(model: WordVectorModel) -> DataFrame:
    """One row per learned word: ``word, vector`` (array of doubles)."""
    return model.vectors()


def embed(model: Transformer, df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``wordvecs``: the mean of each row's token vectors (unknown tokens count as zero)."""
    tokens = tokenizer_stage().transform(fill_text_stage(text).transform(df))
    return model.transform(tokens).drop(TEXT_FILLED, TOKENS)


def label_indexer(label: str = "label", out: str = "indexedLabel") -> StringIndexer:
    """Index labels by descending frequency: the commoner label gets index 0."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc")
