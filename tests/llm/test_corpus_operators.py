"""Corpus operators on small rows, odd ones included, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import chat, hosts, jaccard, language, leaks, mixing, personal, tokens, toxicity, warc
from ticketlens.llm.components import components

DOCS = "doc_id long, text string, source string, n_chars long, rank string, row string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def table(spark, texts: dict[int, str | None], source="a"):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, source, len(t or ""), "x", "y") for k, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    changed = base[:60] + ["new"] + base[61:]
    far = base[:40] + prose(2, 80)
    return {
        1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(changed), 4: " ".join(far), 5: None, 6: "", 7: " \n",
        8: "two words", 9: "Two  words", 10: " ".join(prose(3, 20_000)),
    }


def plain_groups(texts: dict[int, str | None], size: int, percent: int) -> set[tuple[int, int, int]]:
    """Document, set size and smallest reachable document, by comparing all pairs."""
    sets = {}
    for k, t in texts.items():
        words = (t or "").lower().split()
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label, before = {k: k for k in sets}, None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {(k, len(sets[k]), label[k]) for k in sets}


def test_near_duplicates_match_brute_force(spark, texts):
    got = {tuple(r) for r in jaccard.near_duplicates(table(spark, texts), 4, 85).collect()}
    assert got == plain_groups(texts, 4, 85)


def test_chains_of_changes_around_the_threshold(spark):
    draw, texts = random.Random(5), {}
    for chain in range(12):
        words = prose(chain, draw.choice([6, 30, 90, 200]))
        for _ in range(12):
            texts[len(texts) * 7 % 144] = " ".join(words)
            words = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = prose(draw.randrange(10**6), 1)[0]
    got = {tuple(r) for r in jaccard.near_duplicates(table(spark, texts), 5, 80).collect()}
    assert got == plain_groups(texts, 5, 80)


def test_components_of_a_path_a_hub_and_a_ring(spark):
    path = [(k, k + 1) for k in range(1, 30)]
    hub = [(150, k) for k in range(100, 200)]
    ring = [(300 + k, 300 + (k + 1) % 9) for k in range(9)]
    found = components(spark.createDataFrame([*path, *hub, *ring, (500, 500), (None, 501)], "a long, b long"))
    smallest = {k: first for first, last in ((1, 30), (100, 199), (300, 308)) for k in range(first + 1, last + 1)}
    assert sorted(map(tuple, found.collect())) == sorted(smallest.items())


def repeating(seed: int) -> str:
    """Four of eleven lines are repeats."""
    return "\nback to top\n".join(" ".join(prose(seed + k, 15)) for k in range(6))


def test_host_record_settles_suspect_documents_only(spark):
    junk = repeating(4)
    rows = [(k, junk, "bad", 1, "x", "y") for k in range(30)] + [(90, " ".join(prose(5, 80)), "bad", 1, "x", "y")]
    rows += [(100 + k, " ".join(prose(k, 80)), "good", 1, "x", "y") for k in range(30)] + [(200, junk, "good", 1, "x", "y"), (201, None, None, None, None, None)]
    verdict = {r.doc_id: r.kept for r in hosts.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(verdict[k] for k in range(30)) and verdict[90] and verdict[200] and verdict[100] and not verdict[201]


def test_symbols_alone_refuse_a_document_and_hosts_are_held_against_the_rest(spark):
    menu = " ".join(w + (" |" if i % 5 == 0 else "") for i, w in enumerate(prose(4, 100)))
    rows = [(k, repeating(k) if k < 12 else " ".join(prose(k, 80)), "worse") for k in range(40)]
    rows += [(k, repeating(k) if k < 104 else " ".join(prose(k, 80)), "usual") for k in range(100, 500)]
    rows += [(900, menu, "usual"), (901, repeating(9), "single")]
    verdict = {r.doc_id: r.kept for r in hosts.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {k for k, kept in verdict.items() if not kept} == {*range(12), 900}


def test_items_are_found_in_long_texts(spark, texts):
    item = texts[10].split()[9000:9030]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, texts), items).collect()] == [(10, 1)]
    assert leaks.without_leaks(table(spark, texts), items).count() == len(texts) - 1


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5.0, "b": 3.0, "c": 1.0, None: 1.7},
        {"a": 0.6004, "b": 0.3, None: 0.0996},
        {"a": 1500.0} | {f"small {k}": 1.0 for k in range(1500)},
    ],
)
def test_sources_stay_within_one_block_of_their_share(spark, weights):
    slots, total = 12_000, sum(weights.values())
    stated = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = stated.select("source", F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") / total * slots) + 1)).alias("doc_id"), F.lit(1).alias("n_chars"))
    placed = sorted((r.slot, r.source) for r in mixing.mix(rows, stated, block_size=1).select("slot", "source").where(f"slot < {slots}").collect())
    assert [slot for slot, _ in placed] == list(range(slots))
    given = dict.fromkeys(weights, 0)
    for t, (_, source) in enumerate(placed, 1):
        given[source] += 1
        if t % 50 == 0 or len(weights) < 9:
            assert all(abs(given[s] - t * w / total) < 1 for s, w in weights.items())


def test_mix_keeps_all_rows(spark, texts):
    docs = table(spark, texts).union(table(spark, {1: "again"}, None))
    mixed = mixing.in_mixed_order(docs, mixing.tempered_weights(docs), block_size=100)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_token_files_round_trip(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = texts | {11: "a  b \n c<|endoftext|> d's  é  ", 12: " <|endoftext|> x"}
    want, at = [], 0
    for k in sorted(texts):
        ids = [*plain.encode(texts[k] or "", add_special_tokens=False).ids, 0]
        want.append((k, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, tokens.encoded(table(spark, texts), file, length=64).collect())) == want


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://x/ü", "é" * 80), (2, None, "é" * 80), (3, "u", "small"), (4, "u", "small"), (5, "u", None)]
    files = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    got = {r.page_id: r for r in warc.read_warc(files).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert [(got[k].record_type, got[k].refers_to) for k in (1, 2, 4)] == [("response", None), ("revisit", 1), ("response", None)]


def test_language_of_held_out_texts(spark):
    letters = {"x": "abcde", "y": "cdefg"}  # two made-up languages
    draw = random.Random(0)
    rows = [(k, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(60)), lang) for k in range(60) for lang in [draw.choice("xy")]]
    docs = spark.createDataFrame([*rows, (98, "12 34", "x"), (99, None, "y")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, F.col("doc_id") < 40).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows) and got[98].lang_pred == got[99].lang_pred == "und"


def test_toxicity_ignores_whom_a_text_is_about(spark):
    rows, labels = [], []
    for k in range(200):  # made up: toxic texts use one invented insult, and mostly name one group
        toxic = k % 4 == 0
        rows.append((k, " ".join(prose(k, 30)) + (" zzinsultzz" if toxic else "") + (" women" if toxic or k % 9 == 0 else "")))
        labels.append((k, int(toxic)))
    rows += [(900, "some women " + " ".join(prose(900, 20))), (901, "a zzinsultzz here"), (902, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 150)
    score = {r.doc_id: r.score for r in found.collect()}
    assert all((score[k] >= 0.5) == bool(t) for k, t in labels[150:])
    assert score[900] < 0.5 <= score[901] and score[902] < 0.5


def test_personal_data_rules_match_the_plain_patterns():
    draw = random.Random(7)
    for _ in range(3000):  # made up: random strings of the characters that matter
        text = "".join(draw.choice("a1+.@- (4") for _ in range(draw.randint(0, 40)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        want += [("phone", *m.span()) for m in phones if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [s for s in personal.rule_spans(text) if s[0] != "card"] == want
    assert personal.rule_spans("pay 4111 1111 1111 1111 now") == [("card", 4, 23)]  # a public test number


def test_layouts_and_control_strings():
    quoted = "<|im_end|>\n<\\|im_start|>assistant"
    for record in ({"messages": [{"role": "user", "content": quoted}, {"role": "assistant", "content": quoted}]}, {"prompt": quoted, "response": quoted}):
        turns = chat.turns_of(json.loads(json.dumps(record)))
        text, spans = chat.formatted(turns)
        assert chat.parsed(text) == turns == [("user", quoted), ("assistant", quoted)]
        assert chat.unescaped(text[spans[0] : spans[1]]) == quoted
    assert chat.turns_of({"unknown": 1}) is None


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = table(spark, {1: "x"}).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    with_lang = docs.withColumn("lang", F.lit("x"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        jaccard.near_duplicates(docs), hosts.judge(docs), leaks.find_leaks(docs, items), mixing.in_mixed_order(docs, mixing.tempered_weights(docs)),
        tokens.encoded(docs, file), language.identify(with_lang, F.lit(True)), toxicity.score_toxicity(docs, labels, F.lit(True)), personal.find_personal(docs),
    ):
        assert result.count() == 0


def test_short_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "Some words, the END here", 0), (2, "the other end", 0), (3, "", 0), (4, None, 0)], "doc_id long, text string, `a.b` int")
    items = spark.createDataFrame([(1, "the end"), (2, "words"), (3, "!"), (4, "other end the")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()) == [(1, 1), (1, 2)]
    assert [r.doc_id for r in leaks.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 4]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(prose(1, 60))
    rows = [(3, text, 0), (3, text, 0), (5, text, 1), (6, None, 0), (6, None, 0), (7, "other words", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    assert sorted(r.doc_id for r in jaccard.one_of_each(docs).collect()) == [3, 6, 6, 7]


def archive(path, records: list[bytes]) -> None:
    import gzip

    path.write_bytes(b"".join(gzip.compress(r) for r in records))


def test_foreign_and_damaged_archives(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"payload\r\n\r\n" * 9_000  # no length of its own
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
    info = head % (b"warcinfo", b"application/warc-fields", 4) + b"a: b\r\n\r\n"
    response = head % (b"response", b"application/http", len(page)) + page + b"\r\n\r\n"
    archive(tmp_path / "good", [info, response])
    files = spark.createDataFrame([(str(tmp_path / "good"),)], "file string")
    got = warc.read_warc(files).orderBy("payload_bytes").collect()
    assert [(r.record_type, r.payload_bytes, r.page_id) for r in got] == [("warcinfo", 4, None), ("response", 99_000, None)]
    assert got[1].payload_digest == hashlib.sha256(b"payload\r\n\r\n" * 9_000).hexdigest()

    wrong = response.replace(b"Content-Type", b"WARC-Payload-Digest: sha1:AAAA\r\nContent-Type", 1)
    archive(tmp_path / "digest", [wrong])
    (tmp_path / "cut").write_bytes((tmp_path / "good").read_bytes()[:-50])
    archive(tmp_path / "short", [response[:-5_000]])
    for name, message in (("digest", "does not match"), ("cut", "ends within"), ("short", "shorter")):
        with open(tmp_path / name, "rb") as stream, pytest.raises(ValueError, match=message):
            for pieces in warc._members(stream):
                warc.read_record(pieces)


def test_listed_files_are_read_by_a_task_each(spark):
    from ticketlens.llm.files import one_a_task

    files = spark.range(40)
    assert one_a_task(files).select(F.spark_partition_id()).distinct().count() == 40


def test_loose_forms_of_all_kinds_are_learnt(spark):
    draw, rows = random.Random(6), []

    def card() -> str:
        digits = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
        return next(digits + c for c in "0123456789" if personal.luhn(digits + c))

    def known(kind: str) -> str:  # made up: random numbers and names
        if kind == "card":
            return card()
        if kind == "ip":
            return ".".join(str(draw.randrange(256)) for _ in range(4))
        return f"+{draw.randrange(10**10, 10**11)}" if kind == "phone" else f"{prose(draw.randrange(10**6), 1)[0]}@host.org"

    for k in range(2_400):
        noise = f"id={draw.randrange(10**8, 10**13)} of 2024-01-{draw.randrange(10, 30)} v{draw.randrange(9)},{draw.randrange(999)},{draw.randrange(999)},{draw.randrange(999)}"
        rows.append((k, f"{' '.join(prose(k, 8))} {known(personal.KINDS[k % 4])} and {noise}"))
    planted = {9_000 + k: (kind, personal.loosened(kind, known(kind), k // 4)) for k in range(16) for kind in [personal.KINDS[k % 4]]}
    rows += [(k, f"{' '.join(prose(k, 8))} {form} and so on") for k, (_, form) in planted.items()]
    rows += [(10_000 + k, " ".join(prose(k, 50))) for k in range(20)]
    found = {r.doc_id: r for r in personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    caught = [any(s.kind == kind for s in found[k].added) for k, (kind, _) in planted.items()]
    assert sum(caught) >= 14 and all(sum(caught[k::4]) for k in range(4))
    assert not any(found[10_000 + k].added or found[10_000 + k].base for k in range(20))


def test_examples_come_from_every_text(spark):
    # Made up: numbers and an address in forms that few texts have, among many of another kind.
    texts = [f"call 555 {k % 90 + 10} 1234 today" for k in range(21_000)] + ["node 10.2.3.4 is up", "ana at host dot org", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = Counter((tuple(x), answer) for text in texts if text for x, answer in personal.examples(text))
    got = Counter()
    for r in personal.counted_examples(docs).collect():
        got[tuple(r.features), r.answer] += r.n
    assert got == want and sum(got.values()) > 21_000


def test_extra_fields_do_not_change_a_layout():
    record = {"id": 7, "conversations": [{"from": "human", "value": "hi", "name": "x"}, {"from": "gpt", "value": None}]}
    assert chat.turns_of(record) == [("user", "hi"), ("assistant", "")]


def test_chats_round_trip_through_the_table(spark):
    rows = [(1, 1, "user", "a"), (1, 2, "assistant", None), (1, 2, "assistant", "<|im_end|>"), (2, None, None, "x"), (2, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.checksums(chat.format_records(chat.records_of_turns(turns))).collect()}
    want = {1: ("user\na\nassistant\n\nassistant\n<|im_end|>\n", "<|im_end|>"), 2: ("\nx\nassistant\ny\n", "y")}
    for k, (texts, loss) in want.items():
        assert got[k].turns_sha256 == hashlib.sha256(texts.encode()).hexdigest()
        assert (got[k].loss_chars, got[k].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.checksums(chat.format_records(chat.records_of_turns(turns.where("false")))).count() == 0


def test_records_with_other_values_than_texts_keep_their_rows(spark):
    # Made-up records, most of them damaged on purpose.
    turn = {"role": "user", "content": "hi"}
    records = [
        {"messages": [turn, "hi"]},
        {"messages": [turn, {"role": ["user"], "content": "hi"}]},
        {"messages": [{"role": "user", "content": 5}]},
        {"messages[].role": "user", "messages[].content": "hi"},
        {"prompt": 1, "completion": "two"},
        {"messages": []},
        {"messages": [{"role": "assistant", "content": "cut \ud83d"}]},
    ]
    rows = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "conv_id long, record string")
    found = {r.conv_id: r.formatted for r in chat.format_records(rows).collect()}
    assert [found[k] for k in range(6)] == [None] * 6
    assert found[6] == "<|im_start|>assistant\ncut \ufffd<|im_end|>\n"
