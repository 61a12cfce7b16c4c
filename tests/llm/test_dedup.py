import random
import re
import time

import pytest
import xxhash
from helpers_llm import ODD_TEXTS, documents
from pyspark.sql import functions as F

from crashlens.llm import line_dedup, simhash
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.simhash import drop_near_copies, fingerprint_links, simhash_groups


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Smallest id reachable over fingerprints at most ``bits`` apart, by trying all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_simhash_groups_equal_all_pairs(spark, sf0001):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints, 2)
    rows = simhash_groups(documents(spark, texts).withColumn("fp", F.lit("clash"))).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(rows) == len(texts)
    kept = drop_near_copies(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("bits", range(7))
@pytest.mark.parametrize("paired", [2, 50])
def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch, bits, paired):
    if paired == 2 and bits > 4:
        pytest.skip("a large block would offer 43,745 values for each of its fingerprints")
    monkeypatch.setattr(simhash, "PAIRED_BLOCK", paired)
    r = random.Random(bits)
    values = {r.getrandbits(64) for _ in range(12)}
    for v in list(values):
        for _ in range(6):
            for b in r.sample(range(64), max(1, bits + r.choice([-1, 0, 0, 1]))):
                v ^= 1 << b
            values.add(v)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"), bits)
    position = {s: i for i, s in enumerate(signed)}
    parent = list(range(len(values)))
    for link in links.collect():
        a, b = position[link.src], position[link.dst]
        assert (values[a] ^ values[b]).bit_count() <= bits
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert parent == list(components(dict(enumerate(values)), bits).values())


def test_simhash_of_an_empty_table(spark):
    assert simhash_groups(documents(spark, [])).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1 :] == b[start + 1 :] or a[start + 1 :] == b[start:] or a[start:] == b[start + 1 :]


def without_repeats(texts, min_chars):
    """Line removal by comparing every line with all earlier ones."""
    seen, out = [], []
    for text in texts:
        lines, longer, shorter = (text or "").split("\n"), set(), set()
        for i, line in enumerate(lines):
            if not line.strip():
                continue
            if len(line) < min_chars:
                shorter |= {i} if line in seen else set()
            elif any(one_edit(line, s) for s in seen if len(s) >= min_chars):
                longer.add(i)
            seen.append(line)
        written = {i for i, line in enumerate(lines) if line.strip()}
        if written and written == longer | shorter:
            cut = set(range(len(lines)))
        elif longer and not any(len(lines[i]) >= min_chars for i in written - longer):
            cut = longer | shorter
        else:
            cut = longer
        out.append(None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in cut))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_equal_all_pairs(spark, seed):
    r = random.Random(seed)
    alphabet = "ab é漢🎉"
    base = ["".join(r.choice(alphabet) for _ in range(r.randint(5, 14))) for _ in range(12)]

    def line():
        chars = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 2])):
            i = r.randrange(len(chars))
            chars[i : i + r.randint(0, 1)] = r.choice(["", r.choice(alphabet)])
        return "".join(chars)

    texts = ["\n".join(line() for _ in range(r.randint(1, 6))) for _ in range(60)] + ODD_TEXTS + ["", "\n"]
    found = drop_repeated_lines(documents(spark, texts).withColumn("line", F.lit("clash")).withColumn("dropped_lines", F.lit(None)), min_chars=6)
    assert found.columns == [*documents(spark, []).columns, "line", "dropped_lines"]
    rows = {row.doc_id: row for row in found.collect()}
    assert [rows[i].text for i in range(len(texts))] == without_repeats(texts, 6)


def test_copies_go_whole_and_new_texts_keep_short_lines(spark):
    first = "Contents\n\nA line that is long enough to count.\nThe end."
    texts = [first, first, "Contents\nAnother line, and one that is new here.\nThe end.", "The end.\nA line that is long enough to count.\nMore.", "Contents", "Contents\nNew."]
    rows = sorted(drop_repeated_lines(documents(spark, texts)).collect())
    assert [r.text for r in rows] == [first, "", texts[2], "More.", "", texts[5]]
    assert [r.dropped_lines for r in rows] == [0, 3, 0, 2, 1, 0]


def test_many_variants_of_one_line(spark):
    texts = [f"All rights reserved, page {i} of the printed edition" for i in range(300)]
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == without_repeats(texts, 20)


def test_line_dedup_of_repeated_rows_and_an_empty_table(spark):
    twice = documents(spark, ["a line that is long enough\nanother line that is long"])
    assert [r.dropped_lines for r in drop_repeated_lines(twice.union(twice)).collect()] == [0, 0]
    nameless = twice.withColumn("doc_id", F.lit(None).cast("long"))
    assert drop_repeated_lines(nameless).first().dropped_lines == 0
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_very_long_lines_one_character_apart(spark):
    line = "".join(random.Random(3).choices("abcdefgh ", k=2_000_000))
    texts = [line, line[:700_000] + "X" + line[700_000:]]
    start = time.monotonic()
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [line, ""]
    assert time.monotonic() - start < 60


def test_everything_shuffled_gives_the_same(spark, monkeypatch):
    texts = [f"All rights reserved, page {i // 3} of the printed edition\nshort\n{i}" for i in range(60)] + ODD_TEXTS
    monkeypatch.setattr(line_dedup, "small_or_shuffled", lambda df, *_: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [r.text for r in rows] == without_repeats(texts, 20)
