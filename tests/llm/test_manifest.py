"""Merkle manifests against a plain version of their definition."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from kerbside.llm.manifest import build_manifest, folded, inclusion_proofs, leaf_digest, proof_digest

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, levels string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root of the nodes, and the siblings of each on its way there."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 3):
            for k in range(i, min(i + 3, len(nodes))):
                for leaf in below[k]:
                    proofs[leaf] += [n for j, n in enumerate(nodes[i:i + 3], i) if j != k]
        below = [sum(below[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0], digest(*map(field, row[:5]))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: tree([leaf for _, leaf in sorted(sources[s], key=lambda r: (r[0] is not None, r))]) for s in names}
    root, above = tree([grown[s][0] for s in names])
    result = []
    for s, upper in zip(names, above, strict=True):
        for (doc_id, leaf), proof in zip(sorted(sources[s], key=lambda r: (r[0] is not None, r)), grown[s][1], strict=True):
            result.append((doc_id, leaf, grown[s][0], root, digest(*proof, *upper), root))
    return result


def leaves(docs):
    return docs.select("*", leaf_digest().alias("leaf"))


def proved(manifest, rows):
    proofs = inclusion_proofs(manifest, rows).withColumn("folded", folded("leaf", "path"))
    return [tuple(r) for r in proofs.select("row.doc_id", "leaf", "subroot", "root", proof_digest("path"), "folded").collect()]


def test_manifest_equals_its_definition(spark):
    # The hot source needs more levels than one task folds; others have one, two and three documents.
    rows = [(i, "hot", "en", i, f"text {i}", "x", "y") for i in range(2500)]
    rows += [(5, None, None, None, None, "x", "y"), (6, "", "", 0, "", "x", "y"), (7, "é", "fr", 3, "à\n\nb" * 5000, "x", "y"), (8, "é", "fr", 3, "", "x", "y"),
             (None, "zz", "de", 1, "ß", "x", "y"), (9, "zz", "de", 1, "ß", "x", "y"), (9, "zz", "de", 1, "ß", "x", "y"), (9, "zz", "de", 1, "other", "x", "y")]
    manifest = build_manifest(leaves(spark.createDataFrame(rows, DOCS).repartition(3)))
    want = expected(rows)
    assert sorted(proved(manifest, manifest.leaves), key=str) == sorted(want, key=str)
    few = manifest.leaves.where("row.doc_id in (7, 2499)")
    assert sorted(proved(manifest, few)) == sorted(r for r in want if r[0] in {7, 2499})


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"line\n{i}", "x", "y") for i in range(30)], DOCS)
    changed = leaf_digest({"text": F.when(F.col("doc_id") < 4, "changed").otherwise(F.col("text"))}).alias("delivered")
    manifest = build_manifest(docs.select("source", "doc_id", leaf_digest().alias("leaf"), changed))
    proofs = inclusion_proofs(manifest, manifest.leaves)
    assert {r.row.doc_id for r in proofs.where(folded("row.delivered", "path") != F.col("root")).collect()} == {0, 1, 2, 3}


def test_no_documents_and_one(spark):
    empty = build_manifest(leaves(spark.createDataFrame([], DOCS)))
    assert empty.root is None and proved(empty, empty.leaves) == []
    row = (1, "s", "en", 1, "t", "x", "y")
    one = build_manifest(leaves(spark.createDataFrame([row], DOCS)))
    assert proved(one, one.leaves) == expected([row])
