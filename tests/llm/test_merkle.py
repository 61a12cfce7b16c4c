import hashlib

from helpers_llm import DOCUMENTS, ODD_TEXTS, documents
from pyspark.sql import functions as F

from crashlens.llm.merkle import build_manifest, verify_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def folded(tree, at, width=8):
    """Root over the digests ``tree``, and the siblings of the one at ``at`` on the way there."""
    siblings = []
    while len(tree) > 1:
        start = at // width * width
        siblings += [d for i, d in enumerate(tree[start : start + width], start) if i != at]
        tree, at = [sha(*tree[i : i + width]) for i in range(0, len(tree), width)], at // width
    return tree[0], siblings


def slow_proofs(rows, received):
    """What the tree says of each row, by building all of it for every row again."""
    by_lang = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        by_lang.setdefault(row["lang"], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(r) for r in by_lang[lang]] for lang in langs}
    tops = [folded(leaves[lang], 0)[0] for lang in langs]
    out = {}
    for n, lang in enumerate(langs):
        for i, row in enumerate(by_lang[lang]):
            subroot, below = folded(leaves[lang], i)
            root, above = folded(tops, n)
            changed = leaves[lang][:i] + [leaf(received[row["doc_id"]])] + leaves[lang][i + 1 :] if row["doc_id"] in received else None
            again = changed and folded(tops[:n] + [folded(changed, i)[0]] + tops[n + 1 :], n)[0]
            out[row["doc_id"]] = (leaves[lang][i], subroot, root, sha(*below, *above), again, again == root)
    return out


def check(spark, rows, received):
    table, copy = (spark.createDataFrame([tuple(r.values()) for r in part], DOCUMENTS).withColumn("digest", F.lit("clash")).withColumn("tree", F.lit(1)) for part in (rows, received))
    found = verify_rows(build_manifest(table, COLUMNS, "doc_id", "lang"), copy, COLUMNS, "doc_id").collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == slow_proofs(rows, {r["doc_id"]: r for r in received})


def rows_of(texts, langs):
    return [{"doc_id": 3 * i, "text": t, "lang": langs[i % len(langs)], "source": None if i % 5 == 0 else "é|:", "n_chars": None if i % 7 == 0 else i} for i, t in enumerate(texts)]


def test_proofs_equal_a_rebuilt_tree(spark):
    rows = rows_of(ODD_TEXTS * 9, ["en", None, "en", "de", "en", "é", "", "en"])
    rows.append(dict(rows[0], doc_id=10_000, lang="alone"))
    changed = [dict(r, text=(r["text"] or "") + "x") if r["doc_id"] % 4 == 0 else r for r in rows if r["doc_id"] % 10]
    check(spark, rows, changed + [dict(rows[0], doc_id=-5)])


def test_more_groups_than_one_run_holds(spark):
    rows = rows_of(["a", "b", None] * 10, [str(i) for i in range(20)])
    check(spark, rows, rows)


def test_single_row_and_empty_table(spark):
    row = rows_of(["one"], ["en"])
    check(spark, row, row)
    check(spark, row, [dict(row[0], text="two")])
    check(spark, [], [])


def test_recursion_has_no_row_limit(spark):
    spark.conf.set("spark.sql.cteRecursionRowLimit", "10")
    try:
        rows = rows_of(["text"] * 300, ["en"])
        check(spark, rows, rows)
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")


def test_repeated_and_missing_ids(spark):
    table = documents(spark, ["a", "a", "b", "c"]).withColumn("doc_id", F.when(F.col("doc_id") > 2, None).otherwise(7))
    manifest = build_manifest(table, COLUMNS, "doc_id", "lang")
    assert [r.verified for r in verify_rows(manifest, table, COLUMNS, "doc_id").collect()] == [True] * 4
    assert sorted(r.verified for r in verify_rows(manifest, table.where("text <> 'b'"), COLUMNS, "doc_id").collect()) == [False, True, True, True]
