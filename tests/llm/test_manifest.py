"""The manifest of a dataset against a plain recursive version."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from windowpeak.llm import manifest

ROWS = "doc_id long, text string, source string, row string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The root over ``digests`` and the sibling digests of each one."""
    ways = [[] for _ in digests]
    below = [[k] for k in range(len(digests))]
    while len(digests) > 1:
        parents, under = [], []
        for start in range(0, len(digests), 16):
            run = digests[start : start + 16]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest("".join(run)))
            under.append([leaf for part in below[start : start + 16] for leaf in part])
        digests, below = parents, under
    return digests[0], ways


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(by_source[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    found = []
    for k, s in enumerate(order):
        for (*_, leaf), way in zip(sorted(by_source[s]), trees[s][1], strict=True):
            found.append((leaf, trees[s][0], root, digest("".join(a + b for a, b in way + above[k]))))
    return sorted(found)


def made_up_rows(sizes):
    rows, pick = [], random.Random(3)
    for source, n in sizes.items():
        rows += [(pick.randrange(10**6), pick.choice(["é", "", None, "text"]), source, "clash") for _ in range(n)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"hot": 300, "b": 17, None: 16, "é": 1, "": 33}, {f"s{k}": 1 for k in range(20)}, {"only": 1}, {"only": 5}],
    ids=["unlike sources", "single rows", "one row", "one source"],
)
def test_proofs_equal_a_recursive_tree(spark, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "MAX_LOOKING", 3)
    rows = made_up_rows(sizes)
    rows += rows[:1] + [(None, "no id", rows[0][2], None)] if len(rows) > 5 else []
    given = spark.createDataFrame(rows, ROWS).repartition(5)
    found = manifest.proofs(given.withColumn("leaf", manifest.row_digest(*map(F.col, given.columns))), "source", "doc_id")
    folded, changed = manifest.folded_root(F.col("row.leaf"), F.col("proof")), manifest.folded_root(F.sha2(F.lit("other"), 256), F.col("proof"))
    found = found.select("row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), folded, changed).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r[4] == r.root != r[5] for r in found)


def test_an_empty_table_has_no_proofs(spark):
    given = spark.createDataFrame([], ROWS).withColumn("leaf", F.lit("x"))
    assert manifest.proofs(given, "source", "doc_id").count() == 0
