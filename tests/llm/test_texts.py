"""Languages, personal data, credentials and benchmark passages. All names, numbers and keys are made up for the tests."""

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from post_analytics.llm import contamination, credentials, language, personal_data
from post_analytics.llm.jobs import document_languages
from post_analytics.sources.tables import read_table


def test_held_out_languages_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert np.mean(held) > 0.95


def test_words_of_mixed_texts_and_texts_without_letters(spark):
    model = language.fit_language_model([("en", "the house and the garden " * 20), ("de", "das haus und der garten " * 20)])
    labels = [name for _, name in model.word_languages("the house and the garden das haus und der garten")]
    assert labels == ["en"] * 5 + ["de"] * 5
    docs = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !", "x"), ("the house", "x")], "text string, score string")
    got = language.detect_languages(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en"] and got[0].score == 0


def test_every_letter_of_a_long_token_counts():
    model = language.fit_language_model([("en", "the house and the garden " * 20), ("de", "das haus und der garten " * 20)])
    ends = "the,house,and,the,garden," * 2
    token = ends + "das,haus,und,der,garten," * 20 + ends
    names, _ = model.predict([token, "the house", f"the {token} house"])
    assert names.tolist() == ["de", "en", "de"]
    assert model.word_languages(f"{token} - the")[0] == (token, "de")
    assert "".join(language._words("字" * 150)) == "字" * 150


def test_copies_take_no_place_from_other_texts_and_languages(spark):
    rows = [("en", "many copies")] * 3_000 + [("en", f"text {'x' * i}") for i in range(1, 30)] + [("fr", "un")] * 900
    docs = spark.createDataFrame([*rows, ("de", "eins"), ("de", None), ("de", "12"), (None, "x")], "lang string, text string")
    sample = language.sample_passages(docs, 10)
    assert len(set(sample)) == len(sample) == 12
    assert {("fr", "un"), ("de", "eins")} < set(sample)


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([("the house", None), (None, None)], "text string, lang string")
    model = language.fit_language_model(language.sample_passages(docs, 10))
    assert [(r.lang_pred, r.score) for r in language.detect_languages(docs, model).collect()] == [("und", 0.0)] * 2


def test_forward_backward_matches_enumeration():
    chance = np.random.default_rng(1)
    scores, moves = chance.normal(size=(5, 3)), chance.normal(size=(3, 3))
    got, _ = language.marginals(scores, np.array([3, 2]), moves)
    want = np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + moves[path[0], path[1]] + moves[path[1], path[2]])
        for t, k in enumerate(path):
            want[t, k] += weight
    assert np.allclose(got[:3], want / want.sum(axis=1, keepdims=True))


def _plain(text):
    found = [(1, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(2, *m.span())] if all(int(p) <= 255 for p in m.group().split(".")) else []
    for kind, pattern, low, high in ((3, r"[0-9]([\x20-]?[0-9])+", 13, 19), (4, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == 4 or personal_data.luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found)


def test_mentions_match_plain_patterns():
    parts = [*"0123456789", "@", "a.b", "-", " ", "+", "(", ")", ".", "4111111111111111", "+1 (279) 555-0216", "é", "256", "1.2.3.4"]
    chance = random.Random(2)
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        assert sorted((m.label, m.start, m.end) for m in personal_data.mentions(text) if m.label) == _plain(text)


def test_a_doubtful_number_follows_its_twin(spark):
    field = personal_data.fit_mention_field(["Call +1 (279) 555-0216 today", "write to a@b.example or 10.0.0.1"])
    text = "Call +1 (279) 555-0216. Later: (279) 555-0216, not 5551234567."
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    spans = [[(s.kind, text[s.start : s.end], s.by_pattern) for s in r.spans] for r in personal_data.tag_personal_data(docs, field).collect()]
    assert spans == [[("phone", "+1 (279) 555-0216", True), ("phone", "(279) 555-0216", False)], [], []]


def test_forest_tells_credentials_from_long_words(spark):
    chance = random.Random(4)
    hexes = ["".join(chance.choices("0123456789abcdef", k=40)) for _ in range(60)]
    words = ["".join(chance.choices(["house", "garden", "window", "table"], k=4)) for _ in range(60)]
    texts = [f'set token = "{h}" here' for h in hexes[:50]] + [f"a {w} stands here" for w in words] + [f"see {hexes[55]} now", None, ""]
    docs = spark.createDataFrame([(i, t, "f.txt") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    findings = credentials.find_candidates(docs)
    model = credentials.train_forest(credentials.label_by_format(findings), ["house", "garden", "window", "table"])
    got = {r.doc_id: r for r in credentials.judge(findings, model, ["house", "garden", "window", "table"]).collect()}
    assert len(got) == 111 and got[110].value == hexes[55]
    assert all(got[i].is_credential == (i < 50) for i in range(110)) and got[110].is_credential


def test_every_credential_of_a_token_is_a_candidate(spark):
    # Made-up keys and passwords.
    one, two = "q8Zr1LmX0vTt5KcY", "Jw3nB7sPd9Fh2GxE"
    texts = {
        f'{{"token":"{one}","id":"{two}"}}': [one, two],
        f"https://averylonghostname.example/?key={one}&auth=x1": ["//averylonghostname", one, "x1"],
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "user=me pwd: s3same, and more": ["s3same"],
        f"my-long-access-token={one}": ["my-long-access-token=", one],
        "if token==k9&z&page=2": ["k9&z"],
        "password=" + "a&" * 20_000: ["a&" * 20_000],
        "Author: Smith has a secret garden": [],
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    rows = credentials.find_candidates(docs).collect()
    assert [[r.value for r in rows if r.doc_id == i] for i in range(len(texts))] == list(texts.values())
    before = {(r.doc_id, r.value): r.before for r in rows}
    assert before[0, two] == '","id":"' and before[4, one] == "my-long-access-token="


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distances_match_the_plain_recurrence():
    chance = np.random.default_rng(3)
    a, b = chance.integers(0, 4, (300, 9)), chance.integers(0, 4, (300, 9))
    got = contamination.edit_distances(a, b, 5)
    assert got.tolist() == [min(_edits(x, y), 6) for x, y in zip(a.tolist(), b.tolist())]


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    chance = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3_000)]
    passages = [chance.choices(vocabulary, k=chance.randint(20, 60)) for _ in range(150)]
    texts = []
    for words in passages:
        words = list(words)
        for _ in range(len(words) // 10):  # a tenth of the words changed
            words[chance.randrange(len(words))] = "changed"
        texts.append(" ".join([*chance.choices(vocabulary, k=50), *words, *chance.choices(vocabulary, k=50)]))
    texts += [" ".join(chance.choices(vocabulary, k=300)) for _ in range(50)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)] + [(900, None), (901, "w1")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_passages(docs, items, items_per_block=60).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 0.97 * len(passages)
    assert contamination.find_passages(docs, items.limit(0)).count() == 0


def test_passages_with_words_lost_or_gained_are_found():
    chance = random.Random(8)
    words = [f"w{i}" for i in range(2_000)]
    passage, around = words[:50], chance.choices(words[100:], k=80)
    texts = [
        passage[:25] + ["new"] * 6 + passage[25:],
        passage[:22] + passage[28:],
        passage[:20] + ["new"] * 10 + passage[20:],
        passage[:20] + ["new"] * 11 + passage[20:],
    ]
    texts = [" ".join(around[:40] + t + around[40:]) for t in texts] + [" ".join(passage[:30] + passage[31:]), " ".join(passage)]
    found = contamination.PassageIndex([(7, " ".join(passage))]).find(texts)
    assert sorted(found) == [(0, 7, 40, 56, 6), (1, 7, 40, 44, 6), (2, 7, 40, 60, 10), (4, 7, 0, 49, 1), (5, 7, 0, 50, 0)]


def test_all_passages_within_the_allowed_edits_are_found():
    chance = random.Random(9)
    words = [f"w{i}" for i in range(3_000)]
    passages = [chance.choices(words, k=n) for n in (8, 15, 60, 300) for _ in range(40)]
    texts = []
    for passage in passages:
        edited = list(passage)
        for at in sorted(chance.sample(range(len(passage)), len(passage) // 5), reverse=True):
            edited[at : at + 1] = chance.choice([[], ["new"], ["new", edited[at]]])
        texts.append(" ".join(chance.choices(words, k=30) + edited + chance.choices(words, k=30)))
    found = contamination.PassageIndex([(i, " ".join(p)) for i, p in enumerate(passages)]).find(texts)
    assert sorted((text, item) for text, item, *_ in found) == [(i, i) for i in range(len(passages))]


def test_short_passages_and_scripts_without_spaces_are_searched():
    chinese = "北京是中华人民共和国的首都也是全国的政治文化中心"
    index = contamination.PassageIndex([(1, "Who wrote Hamlet?"), (2, chinese), (3, "blue whale"), (4, "whale")])
    texts = [
        "they asked: who wrote Hamlet, and when",
        "who never wrote Hamlet",
        "今天我们学习" + chinese[:9] + chinese[10:] + "。谢谢",
        "a blue whale and a blue whale",
        "blue",
        "whale",
    ]
    assert sorted(index.find(texts)) == [(0, 1, 2, 3, 0), (2, 2, 6, len(chinese) - 1, 1), (3, 3, 1, 2, 0)]
    assert contamination.PassageIndex([(3, "blue whale")]).find(["blue", "whale", "Blue whale"]) == [(2, 3, 0, 2, 0)]
