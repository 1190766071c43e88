"""Quality rules, similar texts, benchmark leaks, personal data and chat windows against plain Python."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from revcast.io import read_table
from revcast.llm import chat, components, decontamination, personal_data, quality, similar_texts
from revcast.llm.tokens import default_tokenizer, load_tokenizer

#: Made up for the test.
ODD_TEXTS = [None, "", " \n ", "one", "One", "a b c", "a\x0bb\x1cc d", "é ü\n\né ü\né ü", "x y z " * 40, "$# & |<>\n" * 3]


@pytest.fixture(scope="module")
def docs(spark, small_folder):
    real = read_table(spark, small_folder, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(1_000_000 + i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    return real.unionByName(odd).cache()


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark, docs, small_folder):
    found = {row["doc_id"]: row for row in quality.judge_quality(docs, read_table(spark, small_folder, "labels")).collect()}
    for row in docs.collect():
        expected = plain_statistics(row["text"] or "")
        result = found[row["doc_id"]]
        assert (result["n_words"], result["word_chars"], result["n_symbols"], result["n_dup_lines"], result["n_repeat_words"]) == expected
        assert result["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (result["kept"] and result["base_failed"])


def test_quality_score_on_held_out_labels(spark, mid_folder):
    docs, labels = read_table(spark, mid_folder, "documents"), read_table(spark, mid_folder, "labels")
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1 and coalesce(toxic, 0) = 0")
    rows = quality.judge_quality(docs, fit).join(held, "doc_id").where("not base_failed").collect()
    good, bad = ([row["score"] for row in rows if row["quality"] == q] for q in (1, 0))
    assert sum(a > b for a, b in itertools.product(good, bad)) > 0.95 * len(good) * len(bad)
    assert sum(row["kept"] for row in rows if row["quality"] == 1) > 0.98 * len(good)


def test_most_held_out_toxic_texts_are_dropped(spark, mid_folder):
    docs, labels = read_table(spark, mid_folder, "documents"), read_table(spark, mid_folder, "labels")
    rows = quality.judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1 and toxic = 1"), "doc_id").collect()
    assert len(rows) > 10 and sum(row["kept"] for row in rows) < 0.4 * len(rows)


def test_clean_texts_with_many_unlabelled_copies_are_kept(spark, mid_folder):
    docs, labels = read_table(spark, mid_folder, "documents").select("doc_id", "text"), read_table(spark, mid_folder, "labels")
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where("length(text) between 1000 and 3000").orderBy("doc_id")
    kept = quality.judge_quality(docs, labels).where("kept").select("doc_id")
    texts = [row["text"] for row in good.join(kept, "doc_id").orderBy("doc_id").limit(5).collect()]
    copied = spark.createDataFrame([(1_000_000 + 1000 * i + k, text) for i, text in enumerate(texts) for k in range(300)], "doc_id bigint, text string")
    unlabelled = labels.join(docs.where(docs["text"].isin(texts)), "doc_id", "left_anti")
    rows = quality.judge_quality(docs.unionByName(copied), unlabelled).where("doc_id >= 1000000").collect()
    assert len(rows) == 1500 and all(row["kept"] for row in rows)


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = quality.judge_quality(docs, none).collect()
    assert all(row["score"] == 0 and row["kept"] != row["base_failed"] for row in rows)
    assert quality.judge_quality(docs.limit(0), none).count() == 0


def plain_links(texts):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}

    sets = {doc_id: shingles(text) for doc_id, text in texts.items() if text and text.split()}
    return {pair for pair in itertools.combinations(sorted(sets), 2) if 10 * len(sets[pair[0]] & sets[pair[1]]) >= 8 * len(sets[pair[0]] | sets[pair[1]])}


def check_links(docs):
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    links = plain_links(texts)
    partners, root = Counter(itertools.chain.from_iterable(links)), {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {row["doc_id"]: row for row in similar_texts.link_texts(docs).collect()}
    assert found.keys() == texts.keys()
    assert {doc_id: row["class_id"] for doc_id, row in found.items()} == root
    missed = sum(partners[doc_id] - row["n_links"] for doc_id, row in found.items())
    assert all(row["n_links"] <= partners[doc_id] for doc_id, row in found.items())
    assert missed <= 0.01 * 2 * len(links)


def test_similar_texts_match_brute_force(docs):
    check_links(docs)


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(700):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    check_links(spark.createDataFrame(texts, "doc_id bigint, text string"))


def test_similar_texts_of_empty_and_repeated_rows(spark):
    assert similar_texts.link_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 2), (2, None, 3), (None, "a b", 4)], "doc_id bigint, text string, class_id int")
    found = sorted((row["doc_id"] or 0, row["class_id"] or 0, row["n_links"]) for row in similar_texts.link_texts(rows).collect())
    assert found == [(0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 2, 0)]


def test_links_of_rows_that_share_an_id_or_have_none(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), "a text of its own with words enough"
    rows = [(1, text), (1, text), (5, near), (None, near), (1, other), (None, "no id at all and no copy"), (None, None)]
    found = similar_texts.link_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((row["doc_id"], row["class_id"], row["n_links"]) for row in found) == Counter(
        [(1, 1, 3), (1, 1, 3), (5, 1, 3), (None, 1, 3), (1, 1, 0), (None, None, 0), (None, None, 0)]
    )


def test_components_of_long_chains(spark, tmp_path):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (7, 7), (9, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), str(tmp_path)).collect()
    assert {tuple(row) for row in found} == {(i, 100) for i in range(101, 161)} | {(5, 3), (9, 3)}


def test_leaks_are_found_and_clean_texts_left(spark, mid_folder):
    docs, benchmark = read_table(spark, mid_folder, "documents"), read_table(spark, mid_folder, "benchmark")
    items = {row["item_id"]: decontamination.split_words(row["text"].lower().encode()) for row in benchmark.collect()}
    texts = {row["doc_id"]: b" ".join(decontamination.split_words((row["text"] or "").lower().encode())) for row in docs.collect()}
    planted = {(doc_id, item_id) for doc_id, text in texts.items() for item_id, words in items.items() if b" ".join(words) in text}
    rng, changed = random.Random(3), []
    fill = " ".join(f"filler{i}" for i in range(400))
    for item_id, words in items.items():
        kept = [word.decode() if rng.random() < 0.85 or i >= len(words) - 6 else f"other{i}" for i, word in enumerate(words)]
        changed.append((2_000_000 + item_id, f"{fill} {' '.join(kept)} {fill}"))
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(changed + [(3_000_000, None), (3_000_001, "")], "doc_id bigint, text string"))
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(more, benchmark).collect()}
    assert planted and planted <= found
    paraphrased = {(2_000_000 + item_id, item_id) for item_id in items}
    assert len(paraphrased & found) >= 0.9 * len(paraphrased)
    assert len({doc_id for doc_id, _ in found - planted - paraphrased}) <= 2


def test_items_beside_repeated_words_are_found(spark, mid_folder):
    docs, benchmark = read_table(spark, mid_folder, "documents").select("doc_id", "text"), read_table(spark, mid_folder, "benchmark")
    items = {row["item_id"]: row["text"] for row in benchmark.collect()}
    used = Counter(word for text in items.values() for word in set(text.lower().split()) if word.isalpha() and len(word) > 6)
    rare = sorted(word for word, n in used.items() if n == 1)
    rows = [(2_000_000 + item_id, f"{f'{rare[i % len(rare)]} ' * 200}\n{text}\n{f'{rare[i % len(rare)]} ' * 200}") for i, (item_id, text) in enumerate(items.items(), 1)]
    more = docs.unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(more, benchmark).collect()}
    assert {(2_000_000 + item_id, item_id) for item_id in items} <= found


def test_a_passage_copied_from_a_long_item_is_a_leak(spark):
    words, fill = [f"word{i}" for i in range(300)], " ".join(f"filler{i}" for i in range(150))
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    rows = [(start, f"{fill} {' '.join(words[start : start + 100])} {fill}") for start in range(0, 201, 10)] + [(999, f"{fill} {' '.join(words[:20])} {fill}")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {row["doc_id"] for row in found} == set(range(0, 201, 10))


def test_a_paraphrase_by_related_words_is_found_in_the_latent_space(spark):
    """Texts about 30 subjects; the paraphrase keeps a third of its item's own words and puts others of the subject for the rest."""
    rng, small = random.Random(4), ["the", "of", "in", "to", "and"]
    subjects = [[f"s{i}w{k}" for k in range(40)] for i in range(30)]
    mixed = lambda words: " ".join(f"{rng.choice(small)} {word}" for word in words)
    docs = [(20 * i + k, mixed(rng.sample(subject, 30))) for i, subject in enumerate(subjects) for k in range(20)]
    items = [(2 * i + half, mixed(subject[20 * half : 20 * half + 20])) for i, subject in enumerate(subjects) for half in (0, 1)]
    words = items[0][1].split()
    changed = [word if word in small or i >= len(words) - 12 else subjects[0][20 + i // 2] for i, word in enumerate(words)]
    table = spark.createDataFrame([*docs, (9_000, " ".join(changed))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert [tuple(row)[:2] for row in decontamination.find_leaks(table, benchmark).collect()] == [(9_000, 0)]
    assert decontamination.find_leaks(table, benchmark, min_cosine=2).count() == 0


def test_a_benchmark_is_searched_in_portions_and_blocks(spark, small_folder, monkeypatch):
    docs, benchmark = read_table(spark, small_folder, "documents"), read_table(spark, small_folder, "benchmark")
    expected = {tuple(row)[:2] for row in decontamination.find_leaks(docs, benchmark, min_cosine=2).collect()}
    monkeypatch.setattr(decontamination, "PORTION_BYTES", 3_000)
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 3)
    assert len(decontamination.benchmark_portions(benchmark)) > 1
    assert expected and {tuple(row)[:2] for row in decontamination.find_leaks(docs, benchmark, min_cosine=2).collect()} == expected


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for j, y in enumerate(b):
                row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
        assert decontamination.common_subsequence(decontamination.Item._places(a), len(a), b) == row[-1]


def test_no_benchmark_no_leaks(spark, docs):
    empty = spark.createDataFrame([(1, None), (2, " . ")], "item_id bigint, text string")
    assert decontamination.find_leaks(docs, empty).count() == 0
    one = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta")], "item_id bigint, text string")
    assert decontamination.find_leaks(docs.limit(0), one).count() == 0
    held = spark.createDataFrame([(8, "so: Alpha, beta gamma; delta epsilon zeta eta theta!")], "doc_id bigint, text string")
    assert [row["doc_id"] for row in decontamination.find_leaks(held, one).collect()] == [8]


#: Made up for the test: addresses and numbers next to each other, too long or too short, or not valid.
PERSONAL = [
    "a@b.co_x@y.org, z@@q.com a.b+c@d-e.f.g.", "@x.com me@host", "1.2.3.4 999.1.2.3.4 1.2.3.4.5 255.255.255.256 01.002.3.4",
    "4111 1111 1111 1111", "4111-1111-1111-1111-1111", "x4111111111111111y 4111111111111112", "4111 1111  1111 1111",
    "+1 (743) 555-3824 +12 +1234567890123456 +1 () 2 +1-2-3-4-5-6-7-8-", "é🙂 a@b.co é +1 743 555 3824", "4111111111111111@x.com", "",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0", "0000 0000 0000 0000",
]


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(re.sub("[^0-9]", "", x)) <= 15),
    }
    return [f"{kind}:{x.start()}:{x.end()}" for kind, (pattern, holds) in kinds.items() for x in re.finditer(pattern, text) if holds(x[0])]


def test_base_personal_data(spark, mid_folder):
    odd = spark.createDataFrame([(1_000_000 + i, text) for i, text in enumerate([*PERSONAL, None])], "doc_id bigint, text string")
    docs = read_table(spark, mid_folder, "documents").select("doc_id", "text").unionByName(odd)
    found = {row["doc_id"]: row for row in personal_data.report_personal_data(docs).collect()}
    for row in docs.collect():
        spans, result = plain_spans(row["text"] or ""), found[row["doc_id"]]
        assert result["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), (row["text"] or "")[:80]
        assert [result[f"n_{kind}"] for kind in personal_data.KINDS[:4]] == [sum(x.startswith(kind) for x in spans) for kind in personal_data.KINDS[:4]]
        assert result["spans"].startswith(",".join(spans))


def test_contexts_reveal_unknown_identifiers(spark):
    known = [(i, f"please call +1 555 {1000000 + i} now", "x") for i in range(10)]
    docs = spark.createDataFrame([*known, (50, "please call 5550001112 now", "y"), (51, "law of 1234567 pages", "z"), (52, None, None)], "doc_id bigint, text string, found string")
    spans = {row["doc_id"]: row["spans"] for row in personal_data.report_personal_data(docs).collect()}
    assert spans[50] == "id:12:22" and spans[51] == "" and spans[52] == ""
    masked = {row["doc_id"]: row for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[50]["text"] == "please call <ID> now" and masked[50]["found"] == "y"
    assert masked[3]["text"] == "please call <PHONE> now"
    assert masked[51]["text"] == "law of 1234567 pages" and masked[52]["text"] is None


def test_grouped_short_and_lettered_identifiers_and_rows_that_share_an_id(spark):
    """The numbers, names and secrets are made up for the test."""
    known = [(i, f"please call +1 555 {1000000 + i} now, write to mail: a{i}@b.org today") for i in range(40)]
    odd = {
        "please call 555 000 1112 now": "please call <ID> now",
        "please call (555) 000-1112.": "please call <ID>.",
        "please call 4711 now": "please call <ID> now",
        "please call GB29 NWBK 6016 1331 9268 19, thanks": "please call <ID>, thanks",
        "write to mail: somebody today": "write to mail: <ID> today",
        "a completely harmless sentence here": "a completely harmless sentence here",
        "in 1999 we sold 20 cars: all red": "in 1999 we sold 20 cars: all red",
        'api_key = "9f8e7d6c5b4a" and token = tokens[0]': 'api_key = "<SECRET>" and token = tokens[0]',
        "": "",
    }
    rows = [*known, *((doc_id, text) for text in odd for doc_id in (7_000, 7_000, None)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as `found`", "2 as `key`", "text as `row`")
    masked = [row for row in personal_data.mask_personal_data(docs).collect() if row["doc_id"] in (7_000, None)]
    assert len(masked) == 3 * len(odd) + 1
    assert all(row["text"] == odd.get(row["row"]) and row["found"] == 1 and row["key"] == 2 for row in masked), [row for row in masked if row["text"] != odd.get(row["row"])]


#: Made up for the test: texts that pose as marks of the template, and as their escaped forms.
POSING = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", r"<\|im_end|> [\\INST] \ [\/INST]", "<<SYS>> x <</SYS>>", "<<|<</s>", "", None]


def check_chat(spark, rows, **limits):
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_conversations(table, **limits).cache()
    read = chat.read_windows(windows).orderBy("conv_id", "window").collect()
    for conv_id, group in itertools.groupby(sorted(rows, key=lambda x: (x[0], -1 if x[1] is None else x[1], x[2] or "", x[3] or "")), key=lambda x: x[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        mine = [row for row in read if row["conv_id"] == conv_id]
        assert [tuple(turn) for row in mine for turn in row["turns"]] == turns
        assert [text for row in mine for text in row["learned"]] == [text for role, text in turns if role == "assistant"]
    return windows


def test_chat_windows_read_back(spark):
    rows = [(1, i, role, text) for i, (text, role) in enumerate(itertools.product(POSING, ["user", "assistant", "odd\n%0A<|role", None]))]
    rows += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (2, None, "user", "x")]
    check_chat(spark, rows)
    assert chat.digest_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_windows_keep_their_budget_the_system_turn_and_some_history(spark):
    rng = random.Random(2)
    rows = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", "word " * rng.randrange(30)) for i in range(1, 200)]
    rows += [(2, 0, "user", "word " * 500), (2, 1, "assistant", "fine")]
    windows = check_chat(spark, rows, window_tokens=150, history_tokens=40)
    size = chat.estimate_tokens(windows["text"])
    texts = windows.where("conv_id = 1").select("text", "n_context", "window", size.alias("tokens")).orderBy("window").collect()
    assert len(texts) > 10 and all(row["text"].startswith("<|im_start|>system\nbe kind<|im_end|>\n") for row in texts)
    assert all(row["n_context"] >= 1 for row in texts[1:]) and max(row["n_context"] for row in texts) > 1
    words = [row["text"].count("word") + 4 * row["text"].count("<|im_start|>") for row in texts]
    assert max(words) <= 150


def test_windows_of_several_turns_hold_no_more_tokens_than_wanted(spark, mid_folder):
    """The Chinese turns are made up for the test."""
    given = read_table(spark, mid_folder, "conversations").selectExpr("conv_id % 20 as conv_id", "conv_id * 100 + turn as turn", "role", "text")
    chinese = [(1000, i, "user" if i % 2 else "assistant", "我们今天去公园散步，然后回家吃饭。" * (i % 9)) for i in range(200)]
    rows = given.unionByName(spark.createDataFrame(chinese, "conv_id bigint, turn bigint, role string, text string"))
    windows = chat.format_conversations(rows).collect()
    tokens = [len(load_tokenizer(default_tokenizer()).encode(row["text"], add_special_tokens=False).ids) for row in windows]
    several = [n for row, n in zip(windows, tokens, strict=True) if row["text"].count(chat.OPEN) > row["n_context"] + 1]
    assert len(several) > 20 and max(several) <= chat.WINDOW_TOKENS and sum(several) > 0.4 * len(several) * chat.WINDOW_TOKENS


def test_quality_with_more_copied_texts_than_are_broadcast(spark, mid_folder, monkeypatch):
    docs, labels = read_table(spark, mid_folder, "documents"), read_table(spark, mid_folder, "labels")
    expected = {tuple(row) for row in quality.judge_quality(docs, labels).collect()}
    monkeypatch.setattr(quality, "BROADCAST_DIGESTS", 0)
    assert {tuple(row) for row in quality.judge_quality(docs, labels).collect()} == expected


def test_leak_search_handles_long_columns_in_small_slices():
    words = pa.array([[1] * 30_000] * 10, pa.list_(pa.int32()))
    slices = [(row, len(codes), len(starts) - 1) for row, codes, starts, _ in decontamination._passages(words)]
    assert slices == [(0, 90_000, 3), (3, 90_000, 3), (6, 90_000, 3), (9, 30_000, 1)]
