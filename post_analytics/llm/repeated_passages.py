"""Removal of passages that repeat within a corpus, by a distributed sort of suffixes.

A passage repeats when a string of ``length`` bytes also starts earlier: in a
document with a smaller id, or further up in the same one. Every such string is
the beginning of a suffix, and equal strings stand together once the suffixes
are sorted.

Sorting a suffix for every byte would move each byte a hundred times. Instead,
the strings that share a landmark travel together as one record. A string's
landmark is the place in it where a hash of ``GRAM`` bytes is least, so equal
strings have theirs at the same distance, whatever surrounds them.

1. Landmarks whose bytes occur once in the corpus cannot lie in a repeat and are left out.
2. The suffixes that start at the other landmarks are range-partitioned by their leading
   bytes, with splitters that Spark samples. Ties are split by position, so a passage that
   many documents share spreads over several partitions.
3. Each partition sorts its strings by multikey quicksort, eight bytes at a time.
4. Strings whose landmark continues beyond a partition are compared across the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 32
# Bytes looked at together, and records of one landmark compared together.
_BLOCK = 1 << 16
_MOST_RECORDS = 20_000
# Stands for a missing id and comes before all others.
_NO_ID = -(1 << 63)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_ID = np.uint64(16)
_RECORD = "suffix binary, before binary, doc bigint, text_key bigint, first bigint, last bigint"
_RUN = "doc bigint, text_key bigint, first bigint, last bigint, string binary"


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on; its high bits depend on all of them."""
    words = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,)).astype(np.uint64)
    pairs = words[:-8] * _ODD + words[8:]
    hashes = (pairs[:-16] ^ (pairs[:-16] >> _HALF)) * _ODD + pairs[16:]
    return (hashes ^ (hashes >> _HALF)) * _ODD


def _least_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of the least (by its high half; the first of equals)."""
    low = np.uint64(0xFFFFFFFF)
    least, n = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    if n < width:
        least = np.minimum(least[: n - width], least[width - n :])
    return (least & low).astype(np.int64)


def landmarks(texts: list[bytes], length: int) -> pd.DataFrame:
    """Group the strings of ``length`` bytes in some texts by landmark.

    Returns a row for each run of strings: the number of its text (``owner``), the
    ``first`` and ``last`` start, the landmark's ``place``, and a ``hash`` of the bytes there in
    48 bits, which take less room to move; a chance match costs a needless
    comparison and nothing else.
    """
    joined = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    starts = np.concatenate(([0], ends))[: len(texts)]
    # No string may run on into the next text.
    edges = np.unique(np.concatenate((starts, np.maximum(starts, ends - length + 1))))
    found = []
    for at in range(0, len(joined) - length + 1, _BLOCK):
        hashes = _gram_hashes(joined[at : at + _BLOCK + length - 1])
        least = _least_positions(hashes, length - GRAM + 1)
        opens = np.concatenate(([True], least[1:] != least[:-1]))
        here = edges[np.searchsorted(edges, at) : np.searchsorted(edges, at + len(least))]
        opens[here - at] = True
        first = np.flatnonzero(opens)
        place = least[first]
        found.append((first + at, np.append(first[1:], len(least)) - 1 + at, place + at, (hashes[place] >> _ID).view(np.int64)))
    first, last, place, hashed = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 4
    owner = np.searchsorted(ends, first, side="right")
    inside = first + length <= ends[owner] if len(first) else np.empty(0, bool)
    start = starts[owner] if len(first) else first
    runs = {"owner": owner, "first": first - start, "last": last - start, "place": place - start, "hash": hashed}
    return pd.DataFrame(runs)[inside]


def equal_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes that start at ``at`` by multikey quicksort and find equal ones.

    Only strings of one ``group`` are compared. Returns indices into ``at`` and,
    for each, the number of its class; classes have two members or more.
    """
    words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    order = np.argsort(group, kind="stable")
    group = group[order]
    for offset in [*range(0, length - 8, 8), length - 8]:
        opens = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
        alone = opens & np.append(opens[1:], True)[: len(opens)]
        order, opens = order[~alone], opens[~alone]
        if not len(order):
            break
        number = np.cumsum(opens) - 1
        word = words[at[order] + offset].astype(np.uint64)
        differs = np.concatenate(([False], word[1:] != word[:-1])) & ~opens
        if differs.any():
            unsorted = np.zeros(number[-1] + 1, dtype=bool)
            unsorted[number[differs]] = True
            part = np.flatnonzero(unsorted[number])
            by_word = part[np.lexsort((word[part], number[part]))]
            order[part], word[part] = order[by_word], word[by_word]
            opens = opens | np.concatenate(([True], word[1:] != word[:-1]))
        group = np.cumsum(opens)
    opens = np.concatenate(([True], group[1:] != group[:-1]))[: len(order)]
    alone = opens & np.append(opens[1:], True)[: len(opens)]
    return order[~alone], np.cumsum(opens[~alone])


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags with one owner."""
    on = np.flatnonzero(flags)
    if not len(on):
        return on, on
    breaks = (np.diff(on) > 1) | (np.diff(owner[on]) != 0)
    return on[np.concatenate(([True], breaks))], on[np.concatenate((breaks, [True]))]


def _grams(rows: pd.DataFrame) -> pd.Series:
    return pd.Series([suffix[:GRAM] for suffix in rows["suffix"]], index=rows.index, dtype=object)


def _ranks(rows: pd.DataFrame) -> np.ndarray:
    """Order of the records' positions in the corpus; a position that comes twice has one rank."""
    keys = [rows[c].to_numpy() for c in ("first", "text_key", "doc")]
    order = np.lexsort(keys)
    steps = np.zeros(len(rows), dtype=bool)
    for key in keys:
        steps[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(rows), dtype=np.int64)
    ranks[order] = np.cumsum(steps)
    return ranks


def _split_copies(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The earliest record of each content, and the runs of all later ones, which repeat it whole."""
    rank = _ranks(rows)
    contents = list(zip(rows["suffix"], rows["before"]))
    earliest: dict[tuple[bytes, bytes], int] = {}
    for i in np.argsort(rank, kind="stable").tolist():
        earliest.setdefault(contents[i], i)
    first_of = np.fromiter((earliest[c] for c in contents), dtype=np.int64, count=len(contents))
    own = first_of == np.arange(len(rows))
    return rows[own], rows[rank > rank[first_of]]


def _compare(rows: pd.DataFrame, torn: set[bytes], length: int) -> pd.DataFrame:
    """Runs of repeated strings among records whose landmarks are complete but for those in ``torn``.

    The strings of torn landmarks that do not repeat here come with their bytes.
    """
    rows, repeated = _split_copies(rows)
    done = repeated[["doc", "text_key", "first", "last"]].assign(string=None)
    grams = _grams(rows)
    is_torn = grams.isin(torn).to_numpy()
    rows = rows.assign(gram=pd.factorize(grams)[0], torn=is_torn)[grams.duplicated(keep=False).to_numpy() | is_torn]
    if rows.empty:
        return done
    rank = _ranks(rows)
    contents = (rows["before"] + rows["suffix"]).tolist()
    sizes = np.fromiter(map(len, contents), dtype=np.int64, count=len(contents))
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), strings)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = place + (np.cumsum(sizes) - sizes)[owner]
    before = np.fromiter(map(len, rows["before"]), dtype=np.int64, count=len(rows))
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    group = rows["gram"].to_numpy()[owner] * length + before[owner] - place
    same, number = equal_strings(data, at, group, length)
    repeats = np.zeros(len(at), dtype=bool)
    if len(same):
        least = np.full(number[-1] + 1, len(rank), dtype=np.int64)
        np.minimum.at(least, number, rank[owner[same]])
        repeats[same] = rank[owner[same]] > least[number]
    begin, end = _runs(repeats, owner)
    found = rows[["doc", "text_key", "first"]].iloc[owner[begin]]
    found = found.assign(last=found["first"] + place[end], first=found["first"] + place[begin], string=None)
    open_ = np.flatnonzero(~repeats & rows["torn"].to_numpy()[owner])
    unsettled = rows[["doc", "text_key", "first"]].iloc[owner[open_]]
    unsettled["first"] += place[open_]
    raw = data.tobytes()
    unsettled = unsettled.assign(last=unsettled["first"], string=[raw[a : a + length] for a in at[open_].tolist()])
    return pd.concat([done, found, unsettled])


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """For each document, hashes of the landmarks whose bytes occur elsewhere in the corpus too."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = landmarks(rows["text"].tolist(), length).sort_values("hash")
            hashed, doc = found["hash"].to_numpy(), rows["doc"].to_numpy()[found["owner"]]
            opens = np.concatenate(([True], hashed[1:] != hashed[:-1]))[: len(hashed)]
            alone = opens & np.append(opens[1:], True)[: len(opens)]
            # One row of a landmark tells the other tasks of it, the rest need no comparison.
            yield pd.DataFrame({"hash": hashed, "doc": doc, "repeats": ~alone, "apart": np.where(opens, 0, 1 + doc % 256)})

    rows = texts.mapInPandas(hashes, "hash bigint, doc bigint, repeats boolean, apart bigint")
    together = F.count("*").over(Window.partitionBy("hash", "apart"))
    return rows.withColumn("n", together).filter("repeats OR n > 1").groupBy("doc").agg(F.collect_set("hash").alias("hashes"))


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Records of the strings around each document's listed landmarks, equal ones of a batch settled at once."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.drop_duplicates(["doc", "text_key"]).sort_values(["doc", "text_key"])
            seen: set[tuple[bytes, bytes]] = set()
            own: list[tuple] = []
            repeated: list[list] = []
            texts, docs, keys = (rows[c].tolist() for c in ("text", "doc", "text_key"))
            sets = (np.asarray(h, dtype=np.int64) ^ (i << 48) for i, h in enumerate(rows["hashes"]))
            wanted = np.concatenate([np.empty(0, np.int64), *sets])
            found = landmarks(texts, length)
            found = found[np.isin(found["hash"].to_numpy() ^ (found["owner"].to_numpy() << 48), wanted)]
            for i, a, b, p in zip(*(found[c].tolist() for c in ("owner", "first", "last", "place"))):
                text, doc, key = texts[i], docs[i], keys[i]
                content = text[p : b + length], text[a:p]
                if content not in seen:
                    seen.add(content)
                    own.append((*content, doc, key, a, b))
                elif repeated and repeated[-1][2:4] == [doc, key] and repeated[-1][5] == a - 1:
                    repeated[-1][5] = b
                else:
                    repeated.append([None, None, doc, key, a, b])
            yield pd.DataFrame([*own, *repeated], columns=["suffix", "before", "doc", "text_key", "first", "last"])

    return texts.mapInPandas(records, _RECORD)


def compare_sorted(
    batches: Iterator[pd.DataFrame], length: int, most_records: int = _MOST_RECORDS
) -> Iterator[pd.DataFrame]:
    """Runs of repeated strings among the sorted records of one partition, compared landmark by landmark.

    Landmarks that may continue elsewhere are torn: the first and the last one of
    the partition, and any with over ``most_records`` records, which come in parts.
    """
    held, torn = None, set()
    for rows in batches:
        settled = rows["suffix"].isna()
        if settled.any():
            yield rows.loc[settled, ["doc", "text_key", "first", "last"]].assign(string=None)
            rows = rows[~settled]
        if rows.empty:
            continue
        if held is None:
            torn = {rows["suffix"].iloc[0][:GRAM]}
        rows = rows if held is None else pd.concat([held, rows])
        latest = rows["suffix"].iloc[-1][:GRAM]
        unfinished = (_grams(rows) == latest).to_numpy()
        if len(rows) > most_records and unfinished.all():
            torn = {latest}
            yield _compare(rows, torn, length)
            held = rows[:0]
            continue
        if not unfinished.all():
            yield _compare(rows[~unfinished], torn, length)
        held = rows[unfinished]
    if held is not None and len(held):
        yield _compare(held, {held["suffix"].iloc[0][:GRAM]}, length)


def _sorted_runs(records: DataFrame, length: int) -> DataFrame:
    """Compare the records of each range partition; what may continue in another one comes with its bytes."""

    placed = records.repartitionByRange("suffix", "doc", "first").sortWithinPartitions("suffix", "doc", "first")
    found = placed.mapInPandas(lambda batches: compare_sorted(batches, length), _RUN)
    position = F.struct("doc", "text_key", "first")
    same = Window.partitionBy("string", F.when(F.isnull("string"), F.col("doc")))
    across = found.withColumn("earliest", F.min(position).over(same))
    return across.filter(F.isnull("string") | (position > F.col("earliest"))).select("doc", "text_key", "first", "last")


def _cut(text: Column, text_key: Column, runs: Column, length: int) -> Column:
    """Spans that the runs cover, merged, and the text without them."""

    @F.pandas_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys, listed in batches:
            out = []
            for data, key, runs in zip(texts, keys, listed):
                spans: list[list[int]] = []
                for a, b in sorted((r["first"], r["last"] + length) for r in (runs if runs is not None else ()) if r["text_key"] == key):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    else:
                        spans.append([a, b])
                edges = [0, *(edge for span in spans for edge in span), len(data or b"")]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else None
                out.append(([{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(out, columns=["spans", "kept"])

    return cut(text, text_key, runs)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one;
    strings are judged on the texts as given. Returns one row for each input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the removed stretches as byte offsets, end
    exclusive) and ``kept`` (the remaining bytes; a cut may split a character).

    Ids are integers. A null text is empty. A null id comes before all others.
    Texts that share an id are ordered by a hash, and rows equal in id and text
    count as one document and get the same result. Further columns are ignored;
    an empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(_NO_ID)).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    # Tells texts that share an id apart. Both joins need the texts dealt by id like this, so Spark moves them once.
    keyed = texts.withColumn("text_key", F.dense_rank().over(Window.partitionBy("doc").orderBy(F.xxhash64("text"))))
    suffixes = _suffixes(keyed.join(_anchored(texts, length), "doc"), length)
    runs = _sorted_runs(suffixes, length).groupBy("doc").agg(F.collect_list(F.struct("text_key", "first", "last")).alias("runs"))
    touched = F.when(F.isnotnull("runs"), F.col("text"))  # other texts need not visit Python
    cut = _cut(touched, F.col("text_key"), F.col("runs"), length)
    return keyed.join(runs, "doc", "left").withColumn("cut", cut).select(
        F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "cut.spans",
        F.coalesce("cut.kept", "text").alias("kept"),
    )
