"""Text operators against plain versions that follow the definitions word for word."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.helpers import ODD_TEXTS, prose, table
from tidemark.llm import chat_format, contamination, line_dedup, mixing, near_duplicates, personal_data, queries, repetition, simple8b, token_counts, token_files
from tidemark.llm.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    """Documents with NULLs, repeated rows and repeated ids, and odd texts."""
    odd = table(spark, ODD_TEXTS, ids=[None, None, *range(10_000_000, 10_000_000 + len(ODD_TEXTS) - 2)])
    stored = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    return stored.unionByName(odd.drop("n_words")).cache()


@pytest.fixture(scope="module")
def rows(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_benchmark_windows(spark, documents, rows, data_dir):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = spark.read.parquet(f"{data_dir}/odd/benchmark.parquet").select("item_id", "text")
    items = items.unionByName(spark.createDataFrame([(-5, "a"), (-6, ""), (-7, None), (-8, "..."), (None, "word")], "item_id long, text string"))
    windows = defaultdict(set)
    for item in items.collect():
        words = word.findall(lower(item.text or ""))
        for at in range(max(1, len(words) - 9) if words and item.item_id is not None else 0):
            windows[tuple(words[at : at + 10])].add(str(item.item_id))
    expected = Counter()
    for doc_id, text in rows:
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        expected[(doc_id, len(words), len(hit), ",".join(sorted(found)))] += 1
    result = contamination.find_benchmark(documents, items).collect()
    got = Counter((r.doc_id, r.n_words, sum(s["last"] - s["first"] for s in r.spans), ",".join(r["items"])) for r in result)
    assert got == expected
    assert any(r.spans for r in result)
    texts = {i: t for i, t in rows}
    for r in result:
        for span in r.spans if Counter(i for i, _ in rows)[r.doc_id] == 1 else []:
            assert len(word.findall(lower(texts[r.doc_id][span["start"] : span["end"]]))) == span["last"] - span["first"]
    clean = contamination.drop_contaminated(documents, items)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not r.spans for r in result)


def test_benchmark_in_several_blocks_and_without_items(spark, documents, data_dir, monkeypatch):
    items = spark.read.parquet(f"{data_dir}/odd/benchmark.parquet")
    whole = contamination.find_benchmark(documents, items).collect()
    monkeypatch.setattr(contamination, "MAX_AUTOMATON_BYTES", 20_000)
    blocks = contamination.find_benchmark(documents, items).collect()
    assert Counter(map(str, whole)) == Counter(map(str, blocks))
    assert not any(r.spans for r in contamination.find_benchmark(documents, items.limit(0)).collect())


def test_repetition_measures(documents, rows):
    expected = Counter()
    for doc_id, text in rows:
        words = WORD.findall(text)
        windows = defaultdict(list)
        for at in range(len(words) - 7):
            windows[tuple(words[at : at + 8])].append(at)
        repeat = {k for ats in windows.values() if len(ats) > 1 for at in ats for k in range(at, at + 8)}
        seen, n_dup = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                n_dup += line in seen
                seen.add(line)
        n = len(words)
        failed = n < 20 or 100 * len(repeat) > 30 * n
        expected[(doc_id, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(repeat), failed)] += 1
    result = repetition.measure_repetition(documents).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in result)
    assert got == expected
    assert not any(r.kept and r.base_failed for r in result)
    kept = repetition.keep_unrepetitive(documents)
    assert kept.columns == documents.columns and kept.count() == sum(r.kept for r in result)


def test_repetition_verdict_agrees_with_quality_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    verdicts = repetition.measure_repetition(docs).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in verdicts) > 0.95 * len(verdicts)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[str]:
    count = lambda m: len(re.findall("[0-9]", m[0]))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count(m) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]


def test_personal_data(documents, rows):
    expected = Counter((doc_id, ",".join(base_spans(text))) for doc_id, text in rows)
    result = personal_data.find_personal_data(documents).collect()
    got = Counter((r.doc_id, ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in personal_data.BASE_KINDS)) for r in result)
    assert got == expected
    assert {s.kind for r in result for s in r.spans} >= {"email", "ip", "card", "phone", "secret"}
    masked = personal_data.mask_personal_data(documents)
    assert masked.columns == documents.columns
    assert not any(base_spans(r.text or "") and "@" in r.text for r in masked.where("text LIKE '%<email>%'").collect())


def test_personal_data_counts_by_kind(spark, data_dir):
    report = queries.personal_data_spans(spark, f"{data_dir}/sf0.001").collect()
    assert any(r.n_email for r in report)
    for r in report:
        kinds = Counter(span.split(":")[0] for span in r.spans.split(",") if span)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))


def test_personal_data_at_awkward_boundaries():
    # Invented addresses and numbers, run together on purpose.
    pieces = ["a@b.c@d.e", "1.2.3.4.5.6.7.8", "1.2..3.4.5.6", "999.1.1.1.1.1", "4111 1111-1111 1111", "4111111111111111 5", "+1 (2) 345-678 9", "+12", "++49 89 1234567", "x+1234567890123456@q.de.", "é@a.b", "..@a-.b.", "0001.0.0.0", "+1..........2"]
    for left in pieces:
        for right in pieces:
            for joint in ("", " ", ".", "-", "@", "+"):
                text = left + joint + right
                found = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in personal_data.find_spans(text) if k < 4]
                assert found == base_spans(text), text


@pytest.mark.parametrize(
    "text, value",
    [
        # Invented passwords, keys and account numbers; the IBANs are the usual published examples.
        ("account: 12345678", "12345678"),
        ("Account number 1234 5678 90, 5 items", "1234 5678 90"),
        ("account_no = '12-345678'", "12-345678"),
        ("account: DE89 3704 0044 0532 0130 00 for the rent", "DE89 3704 0044 0532 0130 00"),
        ("IBAN AT611904300234573201 from May", "AT611904300234573201"),
        ("IBAN: AT61 1904 3002 3457 3201 from May", "AT61 1904 3002 3457 3201"),
        ("iban: DE89370400440532013000.", "DE89370400440532013000"),
        ("iban: DE89370400440532013000é", "DE89370400440532013000"),
        ("account: acct_00aa11bb22cc33dd", "acct_00aa11bb22cc33dd"),
        ("password=hunter2024", "hunter2024"),
        ("password: $3cr.et! then", "$3cr.et!"),
        ('{"password": "two words, \\" too", "a": "b"}', 'two words, \\" too'),
        ("token = 0123456789abcdef.", "0123456789abcdef"),
        ('password="" account: 12.50, account: 123456.78', None),
        ("IBAN: DE88 3704 0044 0532 0130 00", None),
        ("the account of 2024, a token: 12, password", None),
    ],
)
def test_values_after_cue_words(text, value):
    found = [text[a:b] for kind, a, b in personal_data.find_spans(text) if personal_data.KINDS[kind] == "secret"]
    assert found == ([value] if value else [])


def test_repeated_lines(spark, documents):
    shared = "This line stands in many documents, é so."
    made = table(spark, [f" {shared.upper()}\t\nown {i}\n{shared}" for i in range(6)] + [f"{shared[:39]}\nx"] * 6, ids=list(range(-20, -8)))
    docs = documents.unionByName(made.drop("n_words"))
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n") if doc_id is not None else []:
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        expected[(doc_id, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    result = line_dedup.drop_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in result) == expected
    assert sum(r.n_dropped for r in result) >= 10


def test_line_index_can_be_undone(spark):
    long_line = lambda k: f"line {k} " * 8
    first = table(spark, [f"{long_line(i % 3)}\n{long_line(9)}" for i in range(12)]).select("doc_id", "text")
    second = table(spark, [long_line(i % 5) for i in range(20)], ids=list(range(100, 120))).select("doc_id", "text")
    state = lambda index: (sorted(map(str, index.counts.collect())), sorted((r.doc_id, len(r["keys"])) for r in index.repeated_lines().collect()))
    index = line_dedup.LineIndex.build(first)
    grown = index.with_documents(second)
    assert state(grown) == state(line_dedup.LineIndex.build(first.union(second)))
    assert state(grown.without_documents(second)) == state(index) != state(grown)


def test_cuckoo_filter_holds_what_was_inserted_and_not_deleted():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(5000)]
    cuckoo = line_dedup.CuckooFilter.sized(3000)
    cuckoo.insert(keys[:3000])
    assert cuckoo.contains(keys[:3000]).all() and cuckoo.contains(keys[3000:]).mean() < 0.01
    cuckoo.delete(keys[:1500])
    assert cuckoo.contains(keys[1500:3000]).all() and cuckoo.contains(keys[:1500]).mean() < 0.01
    cuckoo.insert(keys * 3)
    assert cuckoo.full and cuckoo.contains(keys).all()


def test_full_cuckoo_filter_stays_full_when_stored():
    for start in range(0, 64 * 300, 64):
        cuckoo = line_dedup.CuckooFilter.sized(30)
        cuckoo.insert([hashlib.md5(str(i).encode()).digest() for i in range(start, start + 4 * len(cuckoo.table))])
        assert line_dedup.CuckooFilter(cuckoo.table).full == cuckoo.full


def test_conversations_read_back(spark, data_dir):
    # Chat turns invented for the test; some imitate the markup.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "<\\\\|x", "|im_end|>", "", None, "<|im_end|><|im_start|>assistant ok", "a\r\n<|"]
    made = [(-1 - i % 3, i // 3, role, text) for i, (role, text) in enumerate((r, t) for r in ("assistant", "user", None, "a\nb<|", "tool\\n") for t in odd)]
    stored = spark.read.parquet(f"{data_dir}/odd/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = stored.unionByName(spark.createDataFrame(made, "conv_id long, turn long, role string, text string"))
    formatted = chat_format.format_turns(turns)
    by_conv = defaultdict(list)
    for r in formatted.collect():
        by_conv[r.conv_id].append((r.turn is not None, r.turn or 0, r.formatted))
    source = Counter((r.conv_id, r.turn, r.role or "", r.text or "") for r in turns.collect())
    assert Counter((r.conv_id, r.turn, *chat_format.parse_turns(r.formatted)[0]) for r in formatted.collect()) == source
    result = {r.conv_id: r for r in chat_format.digest_conversations(formatted).collect()}
    assert result.keys() == by_conv.keys()
    for conv_id, parts in by_conv.items():
        text = "".join(f for _, _, f in sorted(parts))
        read = chat_format.parse_turns(text)
        learned = "".join(t for role, t in read if role == "assistant")
        row = result[conv_id]
        assert (row.n_turns, row.formatted_chars, row.loss_chars) == (len(parts), len(text), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in read).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_path())


def test_packed_token_files(spark, documents, rows, tokenizer):
    files = token_files.write_token_files(documents, new_folder(spark, "test-tokens"), queries.tokenizer_path(), 1)
    result = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    expected, every = Counter(), {}
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected[(doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))] += 1
        every[doc_id] = ids
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in result) == expected
    assert [r.start for r in result] == [sum(r.n_tokens for r in result[:k]) for k in range(len(result))]
    assert [r.doc_id for r in result] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    one = result[len(result) // 2]
    file = max((f for f in files.collect() if f.start <= one.start), key=lambda f: f.start)
    assert token_files.TokenFile(file.file).ids(one.start - file.start, one.start - file.start + one.n_tokens).tolist() == every[one.doc_id]


def test_token_counts_from_flat_files(spark, documents, rows, monkeypatch):
    from tokenizers import Tokenizer

    literal = Tokenizer.from_file(queries.tokenizer_path())
    literal.encode_special_tokens = True
    expected = Counter((i, len(literal.encode(t, add_special_tokens=False).ids)) for i, t in rows)
    result = token_counts.count_tokens(documents, new_folder(spark, "test-flat"), queries.tokenizer_path(), queries.FLAT_END)
    assert Counter(map(tuple, result.collect())) == expected


def test_word_aligned_codes():
    import numpy as np

    dice = np.random.default_rng(3)
    for bits in (1, 3, 9, 16, 40, 64):
        for size in (0, 1, 59, 60, 61, 5000):
            values = dice.integers(0, 1 << bits, size, np.uint64, endpoint=False) if bits < 64 else dice.integers(0, 2**64 - 1, size, np.uint64, endpoint=True)
            assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    folder = new_folder(spark, "test-none")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        contamination.find_benchmark(none, items),
        contamination.drop_contaminated(none, items),
        repetition.measure_repetition(none),
        personal_data.find_personal_data(none),
        line_dedup.drop_repeated_lines(none),
        token_counts.count_tokens(none, folder, queries.tokenizer_path(), queries.FLAT_END),
        token_files.read_token_files(token_files.write_token_files(none, folder, queries.tokenizer_path(), 1)),
        chat_format.digest_conversations(chat_format.format_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    ):
        assert result.count() == 0


def test_extra_columns_with_names_in_use(spark):
    docs = table(spark, [prose(1, 50), None])
    assert repetition.measure_repetition(docs).count() == line_dedup.drop_repeated_lines(docs).count() == 2
    assert repetition.keep_unrepetitive(docs).columns == docs.columns


def test_clashing_names_pass_every_pipeline_stage(spark):
    docs = table(spark, [prose(1, 50), prose(1, 50), None, ""]).selectExpr("*", *(f"doc_id AS {name}" for name in ("gone", "_gone", "Of", "_of", "parts", "_parts", "place", "size", "mark", "group")))
    items = spark.createDataFrame([("i", "no such words")], "item_id string, text string")
    for stage in (repetition.keep_unrepetitive, near_duplicates.drop_near_duplicates, lambda d: contamination.drop_contaminated(d, items), mixing.mix_documents):
        kept = stage(docs)
        assert kept.columns == docs.columns and all(r.gone == r.Of == r.mark == r.doc_id for r in kept.collect())
