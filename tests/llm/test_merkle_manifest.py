"""The manifest against a plain tree built in memory, with wide and narrow trees and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillcast.llm import merkle_manifest

ROWS = [(i, lang, f"text {i} é") for i, lang in enumerate([None, "de", "en", "en", "fr", "en", "en", "de"] * 9)]
ROWS += [(5, "en", "text 5 é"), (5, "en", "text 5 é"), (None, "en", "no id"), (400, "zz", None), (401, "en", "")]


def digest(*values):
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """The digest above all nodes, and the siblings of each on the way there."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [hashlib.sha256("".join(nodes[i] for i in run).encode()).hexdigest() for run in runs]
    return nodes[0], siblings


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    tops = []
    for group in order:
        leaves = sorted((r[0] is not None, r[0] or 0, digest(*r)) for r in groups[group])
        tops.append((*tree([x[2] for x in leaves], fanout), [x[2] for x in leaves]))
    root, above = tree([t[0] for t in tops], fanout)
    return root, sorted((leaf, top, hashlib.sha256("".join(own + shared).encode()).hexdigest())
                        for (top, siblings, leaves), shared in zip(tops, above) for leaf, own in zip(leaves, siblings))


def write(spark, rows, fanout, page_nodes):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clash"))
    right = merkle_manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    received = F.when(F.col("doc_id") % 10 == 3, merkle_manifest.row_digest(F.col("doc_id"), F.col("lang"), F.lit("other"))).otherwise(right)
    return merkle_manifest.write_manifest(table, F.col("lang"), F.col("doc_id"), right, F.struct("doc_id", received.alias("received")),
                                          fanout, page_nodes)


@pytest.mark.parametrize("fanout, page_nodes", [(2, 4), (3, 1024)])
def test_proofs_match_a_plain_tree_and_show_changed_rows(spark, fanout, page_nodes):
    found = merkle_manifest.check_rows(spark, write(spark, ROWS, fanout, page_nodes)).collect()
    root, proofs = expected(ROWS, fanout)
    assert {r.root for r in found} == {root}
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in found) == proofs
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 10 != 3) for r in found)


def test_single_row_is_its_own_root_and_empty_tables_have_none(spark):
    one = merkle_manifest.check_rows(spark, write(spark, ROWS[:1], 2, 4)).first()
    assert one.leaf == one.subroot == one.root == digest(*ROWS[0]) and one.verified
    assert merkle_manifest.check_rows(spark, write(spark, [], 2, 4)).count() == 0


def test_proofs_of_a_few_rows_only(spark):
    manifest = write(spark, ROWS, 2, 4)
    leaves = merkle_manifest.leaves(spark, manifest.folder)
    few = leaves.where("rank = 7").select("tree", "rank", F.col("carried.doc_id").alias("request"))
    found = merkle_manifest.proofs(manifest, few).collect()
    assert len(found) == few.count() > 1
    assert {merkle_manifest.fold(bytes(r.leaf), [bytes(s) for s in r.path]) for r in found} == {manifest.root}
