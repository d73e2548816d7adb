"""Language of each text by a linear-chain conditional random field over its words.

Every word gets a score for each language from its affixes, character n-grams
and a lexicon of frequent words; learned transitions say how readily a writer
switches. Forward-backward gives each word's language in the light of all others,
so a text in two languages is labelled word by word, and the text's language is
the one that most of its words are expected to have.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from post_analytics.llm.remembered import at_work

UNDETERMINED = "und"

# Words remembered by a Python worker between batches.
REMEMBERED_WORDS = 400_000

_LETTERS = re.compile("[A-Za-z]+")
_ALL_LETTERS = regex.compile(r"\p{L}+")


def _features(word: str) -> list[str]:
    """Prefixes of 1 to 3 letters, suffixes of 1 to 4, n-grams of 2 and 3, and the word itself."""
    heads = ["w" + word, "p" + word[:1], "p" + word[:2], "p" + word[:3]]
    tails = ["s" + word[-1:], "s" + word[-2:], "s" + word[-3:], "s" + word[-4:]]
    pairs = [a + b for a, b in zip(word, word[1:])]
    return heads + tails + pairs + [a + b for a, b in zip(pairs, word[2:])]


def _words(token: str) -> list[str]:
    """A token's letters in lower case as one word.

    A token of more than 64 letters is no single word: its runs of letters are taken
    one by one, in pieces of at most 64.
    """
    runs = (_LETTERS if token.isascii() else _ALL_LETTERS).findall(token)
    word = "".join(runs).lower()
    if len(word) <= 64:
        return [word] if word else []
    return [run[i : i + 64].lower() for run in runs for i in range(0, len(run), 64)]


class _Packed:
    """Sequences side by side, longest first, so that one step of the chain is one slice."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ordered = lengths[self.order]
        steps = int(ordered[0]) if len(ordered) else 0
        self.active = len(ordered) - np.searchsorted(ordered[::-1], np.arange(steps), side="right")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1][self.order]
        self.sequence = np.concatenate([np.arange(k) for k in self.active]) if steps else np.zeros(0, dtype=np.int64)
        self.positions = starts[self.sequence] + np.repeat(np.arange(steps), self.active)


def marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, count_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences.

    ``scores`` holds the word scores of all sequences one after the other,
    ``transitions`` the scores of each pair of neighbouring labels. Returns each
    word's label probabilities and, if asked for, the expected count of each pair of labels.
    """
    packed = _Packed(lengths)
    emitted = scores[packed.positions]
    emitted = np.exp(emitted - emitted.max(axis=1, keepdims=True))
    moves = np.exp(transitions - transitions.max()).astype(emitted.dtype)
    forward, backward = np.empty_like(emitted), np.empty_like(emitted)
    pairs, cuts = np.zeros_like(moves), packed.offsets
    for t, n in enumerate(packed.active):
        here = emitted[cuts[t] : cuts[t + 1]]
        if t:
            here = here * (forward[cuts[t - 1] : cuts[t - 1] + n] @ moves)
        forward[cuts[t] : cuts[t + 1]] = here / here.sum(axis=1, keepdims=True)
    for t in range(len(packed.active) - 1, -1, -1):
        here = backward[cuts[t] : cuts[t + 1]]
        here[:] = 1
        if t + 1 < len(packed.active):
            n = packed.active[t + 1]
            after = emitted[cuts[t + 1] : cuts[t + 2]] * backward[cuts[t + 1] : cuts[t + 2]]
            after /= after.sum(axis=1, keepdims=True)
            ahead = after @ moves.T
            here[:n] = ahead
            if count_pairs:
                before = forward[cuts[t] : cuts[t] + n]
                pairs += (before / (before * ahead).sum(axis=1, keepdims=True)).T @ after * moves
    result = np.empty_like(emitted)
    both = forward * backward
    result[packed.positions] = both / both.sum(axis=1, keepdims=True)
    return result, pairs


class LanguageModel(dict):
    """Feature weights and transitions; as a dict, the score rows of tokens met so far.

    -1 stands for a token without letters. One of several words is not remembered: it
    gets -2 or less, and ``several`` has its rows until :meth:`_rows` puts them in place.
    """

    def __init__(self, languages: list[str], features: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        super().__init__()
        self.languages, self.features = languages, features
        self.weights, self.transitions = weights.astype(np.float32), transitions.astype(np.float32)
        self.forget()

    def __reduce__(self):
        return LanguageModel, (self.languages, self.features, self.weights, self.transitions)

    def forget(self) -> None:
        self.clear()
        self.scores = np.zeros((0, len(self.languages)), dtype=np.float32)
        self.used, self.unscored = 0, []
        self.words: dict[str, int] = {}
        self.several: list[list[int]] = []

    def __missing__(self, token: str) -> int:
        rows = [self._row(word) for word in _words(token)]
        if len(rows) > 1:
            self.several.append(rows)
            return -1 - len(self.several)
        row = self[token] = rows[0] if rows else -1
        return row

    def _row(self, word: str) -> int:
        row = self.words.setdefault(word, self.used)
        if row == self.used:
            self.used += 1
            self.unscored.append([i for i in map(self.features.get, _features(word)) if i is not None])
        return row

    def _rows(self, text: str) -> np.ndarray:
        """Score rows of all words of a text."""
        found = np.fromiter(map(self.__getitem__, text.split()), dtype=np.int32)
        if self.several:
            rows = (self.several[-2 - row] if row < -1 else [row] for row in found.tolist())
            found = np.fromiter(chain.from_iterable(rows), dtype=np.int32)
            self.several = []
        return found[found >= 0]

    def _score_new_words(self) -> None:
        """Add up the weights of the words met since the last call."""
        sizes = np.array([len(known) for known in self.unscored], dtype=np.int64)
        flat = np.fromiter(chain.from_iterable(self.unscored), dtype=np.int64, count=sizes.sum())
        new = np.zeros((len(sizes), len(self.languages)), dtype=np.float32)
        if len(flat):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            new[sizes > 0] = np.add.reduceat(self.weights[flat], starts, axis=0)
        self.scores, self.unscored = np.concatenate([self.scores, new]), []

    def _label(self, rows: list[np.ndarray]) -> np.ndarray:
        """Expected share of each language among the words of each text."""
        lengths = np.array([len(r) for r in rows])
        words, _ = marginals(self.scores[np.concatenate(rows)], lengths, self.transitions)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return np.add.reduceat(words, starts, axis=0, dtype=np.float64) / lengths[:, None]

    def word_languages(self, text: str) -> list[tuple[str, str]]:
        """Each token of a text that has letters, with its most likely language."""
        rows = [(t, r) for t in text.split() if len(r := self._rows(t))]
        if not rows or not self.languages:
            return [(t, UNDETERMINED) for t, _ in rows]
        self._score_new_words()
        found = np.concatenate([r for _, r in rows])
        words, _ = marginals(self.scores[found], np.array([len(found)]), self.transitions)
        starts = np.cumsum([0, *(len(r) for _, r in rows[:-1])])
        best = np.add.reduceat(words, starts, axis=0).argmax(axis=1)
        return [(t, self.languages[i]) for (t, _), i in zip(rows, best)]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 where no token has letters or no language is known."""
        if max(len(self), self.used) > REMEMBERED_WORDS:
            self.forget()
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        rows = []
        for text in texts:
            rows.append(self._rows(text))
            if len(self.unscored) > 100_000:
                self._score_new_words()
        self._score_new_words()
        order = sorted((i for i, r in enumerate(rows) if len(r)), key=lambda i: -len(rows[i]))
        while order:  # texts of like length together, a million words at a time
            ends = np.cumsum([len(rows[i]) for i in order])
            group = order[: max(1, int(np.searchsorted(ends, 1_000_000, side="right")))]
            shares = self._label([rows[i] for i in group])
            best = shares.argmax(axis=1)
            names[group] = np.array(self.languages, dtype=object)[best]
            scores[group] = shares[np.arange(len(group)), best].clip(0, 1)
            order = order[len(group) :]
        return names, scores


def fit_language_model(
    passages: list[tuple[str, str]], sequence_words: int = 256, steps: int = 60, penalty: float = 1e-3
) -> LanguageModel:
    """Learn from (language, text) passages.

    Passages are chained into sequences of ``sequence_words`` words, so that the
    transitions see changes of language. Training ascends the conditional
    likelihood for ``steps`` steps. Without a labelled word the model knows no
    language and finds every text undetermined.
    """
    languages = sorted({language for language, _ in passages})
    vocabulary: dict[str, int] = {}
    sequence, labels = [], []
    for language, text in passages:
        words = [w for token in text.split() for w in _words(token)]
        sequence += [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        labels += [languages.index(language)] * len(words)
    if not sequence:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0)))
    found = [_features(w) for w in vocabulary]
    counts = Counter(f for word in found for f in word)
    features = {f: i for i, f in enumerate(f for f, n in counts.items() if n > 1 or f[0] == "w")}
    kept = [[features[f] for f in word if f in features] for word in found]
    of_feature = np.array([i for word in kept for i in word])
    of_word = np.repeat(np.arange(len(kept)), [len(word) for word in kept])
    starts = np.concatenate([[0], np.cumsum([len(word) for word in kept])[:-1]])

    sequence, labels, k = np.array(sequence), np.array(labels), len(languages)
    lengths = np.diff(np.append(np.arange(0, len(sequence), sequence_words), len(sequence)))
    observed = np.bincount(sequence * k + labels, minlength=len(kept) * k).reshape(-1, k)
    inner = np.arange(1, len(labels)) % sequence_words != 0
    moves = np.bincount((labels[:-1] * k + labels[1:])[inner], minlength=k * k).reshape(k, k)

    weights, transitions = np.zeros((len(features), k)), np.zeros((k, k))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(steps):
        scores = np.add.reduceat(weights[of_feature], starts, axis=0)
        words, pairs = marginals(scores[sequence], lengths, transitions, count_pairs=True)
        expected = np.stack([np.bincount(sequence, words[:, j], len(kept)) for j in range(k)], axis=1)
        missed = (observed - expected)[of_word]
        slope = np.stack([np.bincount(of_feature, missed[:, j], len(features)) for j in range(k)], axis=1)
        slope = slope / len(sequence) - penalty * weights / len(features)
        move_slope = (moves - pairs) / len(sequence) - penalty * transitions
        squares += slope**2
        move_squares += move_slope**2
        weights += 0.2 * slope / np.sqrt(squares)
        transitions += 0.2 * move_slope / np.sqrt(move_squares)
    return LanguageModel(languages, features, weights, transitions)


def sample_passages(
    labelled: DataFrame, per_language: int, letters: int = 1500, text: str = "text", lang: str = "lang"
) -> list[tuple[str, str]]:
    """A bounded sample of labelled texts: ``per_language`` different ones of each language, or all, one passage of each.

    A passage has at most ``letters`` characters and comes from anywhere in its
    text. Texts and passages are picked by a hash of the text, so a rerun picks the
    same; copies count once. Rows without a language or a letter are passed over.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("luck"))
    known = known.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Only the luckiest texts, some three times as many as wanted, are ranked, however many tasks read the table.
    texts = known.groupBy("lang").agg(F.approx_count_distinct("luck").alias("texts"))
    chance = F.col("luck") / 2.0**64 + 0.5
    lucky = known.select("lang", "luck").join(F.broadcast(texts), "lang").filter(chance * F.col("texts") < 3 * per_language + 30)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("luck"))
    drawn = lucky.select("lang", "luck").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
    picked = known.join(F.broadcast(drawn.select("lang", "luck")), ["lang", "luck"])  # per_language rows a language
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{letters}}}"), F.lit(0))
    at = F.pmod(F.xxhash64("text", F.lit(1)), F.size("cut")) + 1
    passages = picked.withColumn("cut", cut).select("lang", "luck", F.element_at("cut", at.cast("int")).alias("text"))
    rows = passages.groupBy("lang", "luck").agg(F.min("text").alias("text")).collect()
    return sorted(((row["lang"], row["text"]) for row in rows), key=lambda r: (_shuffled(r[1]), r))


def _shuffled(text: str) -> int:
    """A fixed shuffled order of texts."""
    return zlib.crc32(text.encode())


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; both replace columns of the same name.

    ``score`` is the expected share of the text's words in that language. Texts that
    are null or have no letter get ``und`` and 0. Each row is judged alone, on its whole text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("lang_pred string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        at_work(shared.value)
        for texts in batches:
            names, scores = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.withColumn("__judged", judged(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumns({"lang_pred": F.col("__judged.lang_pred"), "score": F.col("__judged.score")}).drop("__judged")
