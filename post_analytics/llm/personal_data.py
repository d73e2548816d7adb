"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment card and phone numbers.
What merely looks like one (a number or address that no pattern accepts) is left
to the random field: its mentions form a chain in text order, and mentions that
repeat or resemble each other share a potential however far apart they stand.
Loopy message passing then carries a certain label to its doubtful twins, so a
phone number written once with and once without its country code is found twice.
Mentions that a pattern accepts keep their label.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LABELS = ("none", *KINDS)

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*+")
# Every number that a pattern or the field can accept lies in one such stretch.
_NUMERIC = re.compile(r"[0-9+(][0-9 ().+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,3}[0-9])++")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Digits that a doubtful number has at least, and that two numbers share at their end to be alike.
_LIKE_DIGITS = 7


class Mention(NamedTuple):
    """A stretch of text: code points from ``start`` to before ``end``; ``label`` 0 is not yet decided."""

    start: int
    end: int
    label: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Mention]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            certain = "." in domain.group()
            yield Mention(start, domain.end(), 1 if certain else 0)
            done = domain.end() if certain else done
        at = text.find("@", max(at + 1, done))


def _accepted(stretch: str) -> Iterator[Mention]:
    for m in _IP.finditer(stretch):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            yield Mention(m.start(), m.end(), 2)
    for m in _CARD.finditer(stretch):
        digits = _NOT_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield Mention(m.start(), m.end(), 3)
    for m in _PHONE.finditer(stretch):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield Mention(m.start(), m.end(), 4)


def mentions(text: str) -> list[Mention]:
    """All mentions in text order: those that a pattern accepts, and undecided ones that overlap none of these."""
    found = list(_emails(text))
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < _LIKE_DIGITS:
            continue
        certain = list(_accepted(run.group()))
        covered = bytearray(run.end() - run.start())
        for m in certain:
            covered[m.start : m.end] = b"\1" * (m.end - m.start)
        for m in _NUMBER.finditer(run.group()):
            digits = len(_NOT_DIGIT.sub("", m.group()))
            if digits >= _LIKE_DIGITS and 1 not in covered[m.start() : m.end()]:
                certain.append(Mention(m.start(), m.end(), 0))
        found += [Mention(m.start + run.start(), m.end + run.start(), m.label) for m in certain]
    return sorted(found)


def _key(text: str, m: Mention) -> str:
    """Mentions with equal keys are alike: numbers by their last digits, addresses by what stands before the sign."""
    said = text[m.start : m.end]
    return said.partition("@")[0].lower() if "@" in said else _NOT_DIGIT.sub("", said)[-_LIKE_DIGITS:]


def _features(text: str, m: Mention) -> list[str]:
    """What a mention looks like and the words beside it."""
    said = text[m.start : m.end]
    digits = _NOT_DIGIT.sub("", said)
    signs = "".join(sorted(set(said) - _ALNUM))
    before, after = text[max(0, m.start - 40) : m.start].split(), text[m.end : m.end + 40].split()
    return [
        "any",
        "signs" + signs,
        f"digits{min(len(digits), 20)}",
        f"signs{signs}digits{min(len(digits), 20)}",
        f"check{13 <= len(digits) <= 19 and luhn(digits)}",
        f"parts{said.count('.')}",
        "before" + (before[-1].lower() if before else ""),
        "after" + (after[0].lower() if after else ""),
    ]


_ALNUM = frozenset(string.ascii_letters + string.digits)


def _links(keys: list[str]) -> np.ndarray:
    """Pairs of each mention and the next one alike."""
    last: dict[str, int] = {}
    pairs = []
    for i, key in enumerate(keys):
        if key in last:
            pairs.append((last[key], i))
        last[key] = i
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


class MentionField(NamedTuple):
    """Feature weights, and the potentials of neighbours in the chain and of mentions alike."""

    features: dict[str, np.ndarray]
    chain: np.ndarray
    alike: float

    def scores(self, text: str, found: list[Mention]) -> np.ndarray:
        """Each mention's own score for each label; a decided mention has only its label."""
        own = np.zeros((len(found), len(_LABELS)))
        for i, m in enumerate(found):
            for f in _features(text, m):
                if f in self.features:
                    own[i] += self.features[f]
            if m.label:
                own[i] = -1e3
                own[i, m.label] = 0
        return own

    def label(self, text: str, found: list[Mention], rounds: int = 20) -> np.ndarray:
        """Label probabilities of each mention after loopy message passing."""
        own, k = self.scores(text, found), len(_LABELS)
        chain = np.stack([np.arange(len(found) - 1), np.arange(1, len(found))], axis=1)
        skips = _links([_key(text, m) for m in found])
        ends = np.concatenate([chain, skips])
        tables = np.concatenate(
            [np.broadcast_to(self.chain, (len(chain), k, k)), np.broadcast_to(self.alike * np.eye(k), (len(skips), k, k))]
        )
        source = np.concatenate([ends[:, 0], ends[:, 1]])
        target = np.concatenate([ends[:, 1], ends[:, 0]])
        tables = np.exp(np.concatenate([tables, tables.transpose(0, 2, 1)]))
        n = len(ends)
        messages = np.zeros((2 * n, k))
        for _ in range(rounds):
            beliefs = own.copy()
            np.add.at(beliefs, target, messages)
            back = np.concatenate([messages[n:], messages[:n]])
            sent = beliefs[source] - back
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, tables))
            new -= new.max(axis=1, keepdims=True)
            if np.abs(new - messages).max(initial=0) < 1e-3:
                break
            messages = (new + messages) / 2
        beliefs = own.copy()
        np.add.at(beliefs, target, messages)
        likely = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def fit_mention_field(texts: list[str], steps: int = 200, penalty: float = 0.02) -> MentionField:
    """Learn from texts by the patterns' own decisions.

    Accepted mentions teach their kind, undecided ones teach "none" unless they
    resemble an accepted one. The weights maximise the pseudo-likelihood: each
    label given the labels around it. Without examples the field adds only what
    resembles an accepted mention.
    """
    k, rows, labels, neighbours, twins = len(_LABELS), [], [], [], []
    for text in texts:
        found = mentions(text)
        keys = [_key(text, m) for m in found]
        certain = {key: m.label for key, m in zip(keys, found) if m.label}
        linked: dict[int, list[int]] = {}
        for a, b in _links(keys).tolist():
            linked.setdefault(a, []).append(found[b].label)
            linked.setdefault(b, []).append(found[a].label)
        for i, m in enumerate(found):
            if m.label or keys[i] not in certain:
                rows.append(_features(text, m))
                labels.append(m.label)
                neighbours.append((found[i - 1].label if i else -1, found[i + 1].label if i + 1 < len(found) else -1))
                twins.append(np.bincount(linked.get(i, []), minlength=k))
    index: dict[str, int] = {}
    for row in rows:
        for f in row:
            index.setdefault(f, len(index))
    weights, chain, alike = np.zeros((len(index), k)), np.zeros((k, k)), _ALIKE
    if rows:
        x = np.array([[index[f] for f in row] for row in rows])
        y, near, twin = np.eye(k)[labels], np.array(neighbours), np.array(twins)
        has_left, has_right = near[:, 0] >= 0, near[:, 1] >= 0
        for _ in range(steps):
            score = weights[x].sum(axis=1) + alike * twin
            score[has_left] += chain[near[has_left, 0]]
            score[has_right] += chain[:, near[has_right, 1]].T
            likely = np.exp(score - score.max(axis=1, keepdims=True))
            missed = (y - likely / likely.sum(axis=1, keepdims=True)) / len(rows)
            slope = np.zeros_like(weights)
            np.add.at(slope, x, missed[:, None, :])
            chain_slope = np.zeros_like(chain)
            np.add.at(chain_slope, near[has_left, 0], missed[has_left])
            np.add.at(chain_slope.T, near[has_right, 1], missed[has_right])
            weights += slope - penalty / len(rows) * weights
            chain += chain_slope - penalty / len(rows) * chain
            alike += float((missed * twin).sum()) - penalty / len(rows) * (alike - _ALIKE)
    return MentionField({f: weights[i] for f, i in index.items()}, chain, alike)


# What being alike counts for before anything is learned: enough to outweigh a doubtful look.
_ALIKE = 8.0


def find_personal_data(text: str, field: MentionField, certainty: float = 0.9) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, whether a pattern accepts it) by kind, then start."""
    found = mentions(text)
    spans = [(m.label, m.start, m.end, True) for m in found if m.label]
    if len(spans) < len(found):
        likely = field.label(text, found)
        best = likely[:, 1:].argmax(axis=1) + 1
        spans += [
            (int(k), m.start, m.end, False)
            for m, k, p in zip(found, best, likely)
            if not m.label and p[k] >= certainty
        ]
    return [(KINDS[k - 1], start, end, certain) for k, start, end, certain in sorted(spans)]


def personal_data_column(text: Column, field: MentionField, certainty: float = 0.9) -> Column:
    """:func:`find_personal_data` of a text column as an array of structs; null counts as empty."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "by_pattern")
        for texts in batches:
            yield pd.Series(
                [[dict(zip(names, span)) for span in find_personal_data(t, field, certainty)] for t in texts],
                dtype=object,
            )

    return found(F.coalesce(text, F.lit("")))


def sample_texts(docs: DataFrame, rows: int, text: str = "text") -> list[str]:
    """What stands around numbers and addresses in a bounded sample of about ``rows`` texts, picked by a hash."""
    share = min(1.0, rows / max(1, docs.count()))
    luck = F.pmod(F.xxhash64(text), F.lit(1_000_003)) / 1_000_003
    around = F.regexp_extract_all(text, F.lit(r"(?s).{0,60}(?:@|[0-9][0-9 ().-]{5,}[0-9]).{0,60}"), F.lit(0))
    telling = F.col(text).rlike("@|[0-9][0-9 ().-]{5,}[0-9]")
    picked = docs.filter((luck < share) & telling).select(F.array_join(F.slice(around, 1, 50), " ").alias("text"))
    return sorted(row["text"] for row in picked.limit(2 * rows).collect())


def tag_personal_data(docs: DataFrame, field: MentionField, text: str = "text", certainty: float = 0.9) -> DataFrame:
    """``docs`` with ``spans``, the personal data of each whole text; it replaces a column of that name.

    Null and empty texts have no spans. Each row is judged alone; repeated rows alike.
    """
    return docs.withColumn("spans", personal_data_column(F.col(text), field, certainty))
