"""Ranked search of a text collection for many items at once, with exact integer scores.

The index is partitioned by term.  Owners of terms follow one another, from the rarest terms to the most
frequent.  Items travel in bundles: a bundle carries scores of the documents that its items have found so
far (sparse accumulators) from owner to owner, and each owner adds what its terms contribute.  After the
last one the best documents of each item are selected.

Documents are dealt into blocks of bounded size, and a bundle does its round for each block apart.  No task
thus holds more than a block's share of a frequent term.  Since only a block's best documents can be among
the best of all, an accumulator is dropped as soon as later owners can no longer lift it among those.  That
never changes the result.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.shared import Shared
from cardwatch.operators.ids import number_rows
from cardwatch.session import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same terms by bytes: what parts them becomes a blank, A-Z becomes lower case.
TERM_BYTES = bytes(
    c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256)
)
BLOCK_DOCS = 8192
BUNDLE_ITEMS = 256
#: Above so many terms the index takes in all terms, instead of sending the wanted ones to every task.
SENT_TERMS = 1_000_000
#: Shares of all documents that part the owners: each takes the terms that occur in more than the share before its own.
OWNER_SHARES = (0.005, 0.04, 0.2)
#: No single occurrence of a term in an item can add more than this times the term's weight.
MOST = 1_000_000


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``number, item_id, term, times`` for every term of each item; equal rows count as one item."""
    distinct = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("_text")).distinct()
    numbered, _ = number_rows(distinct, ["item_id", "_text"], 0, "number")
    lower = F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = numbered.select("number", "item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0))).alias("term"))
    return terms.groupBy("number", "item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _pairs() -> array:
    return array("i")


def index_documents(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents with what each term does in them, a row per block and term.

    ``places`` are positions of documents in their block and ``counts`` how often each holds the term.  The row
    without a term has the block's ``ids`` in ascending order, and all their terms as ``counts``.  With ``terms``
    (a column ``term``) others may be left out.
    """
    spark = docs.sparkSession
    wanted = None
    if terms is not None:
        few = [r[0] for r in terms.select("term").distinct().limit(SENT_TERMS + 1).collect()]
        wanted = Shared(spark, frozenset(t.encode() for t in few)) if len(few) <= SENT_TERMS else None
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType.fromDDL("block long, term string, places array<int>, counts array<int>")
    schema.add("ids", T.ArrayType(source.schema["id"].dataType))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = wanted.value if wanted else None
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, lengths, found = [], [], defaultdict(_pairs)

        def block() -> pa.RecordBatch:
            every = pa.concat_arrays(ids)
            order = pc.sort_indices(every, null_placement="at_end").to_numpy()
            place = np.argsort(order).astype(np.int32)
            pairs = [np.frombuffer(hits, np.int32).reshape(-1, 2) for hits in found.values()]
            n, number = len(found), next(numbers)
            ends = np.cumsum([0, *map(len, pairs)])
            at, times = np.concatenate([np.zeros((0, 2), np.int32), *pairs]).T
            counts = np.append(times, np.array(lengths)[order]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([number] * (n + 1), pa.int64()),
                    pa.array([*found, None], pa.string()),
                    pa.ListArray.from_arrays(pa.array([*ends, ends[-1]], pa.int32()), pa.array(place[at])),
                    pa.ListArray.from_arrays(pa.array([*ends, len(counts)], pa.int32()), pa.array(counts)),
                    pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(every)], pa.int32()), every.take(pa.array(order))),
                ],
                ["block", "term", "places", "counts", "ids"],
            )

        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                if len(lengths) + len(part) > BLOCK_DOCS:
                    yield block()
                    ids, lengths, found = [], [], defaultdict(_pairs)
                ids.append(part["id"])
                for text in part["text"]:
                    words = (text.as_py() or b"").translate(TERM_BYTES).split()
                    times = Counter(words)
                    for term in times if keep is None else times.keys() & keep:
                        found[term].extend((len(lengths), times[term]))
                    lengths.append(len(words))
        if lengths:
            yield block()

    return source.mapInArrow(blocks, schema)


def _array(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _owner_stage(owner: int, top: int, documents: int, all_terms: int, schema: T.StructType):
    """What an owner does with a bundle in one block: add its terms' scores, and drop hopeless accumulators."""
    last = owner == len(OWNER_SHARES)
    names = schema.names

    def stage(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundles):
            return bundles.select(names)
        lengths = _array(bundles["lengths"], 0).astype(np.int64)
        scores = np.zeros((BUNDLE_ITEMS, len(lengths)), np.int64)
        scores[_array(bundles["items"], 0), _array(bundles["places"], 0)] = _array(bundles["scores"], 0)
        damping = 100 - 75 + 75 * lengths * documents // max(all_terms, 1)
        for row in range(len(postings)):
            places, times = _array(postings["places"], row), _array(postings["counts"], row).astype(np.int64)
            gain = postings["weight"][row].as_py() * (1_000_000_000 * times // (1000 * times + 8 * damping[places]))
            for use in postings["uses"][row].as_py():
                scores[use["item"], places] += use["times"] * gain
        later = np.zeros(BUNDLE_ITEMS, np.int64)
        for bound in bundles["bounds"][0].as_py():
            if bound["owner"] > owner:
                later[bound["item"]] += bound["most"]
        full = len(lengths) >= top
        least = np.partition(scores, -top, axis=1)[:, -top] if full else np.zeros(BUNDLE_ITEMS, np.int64)
        items, places = np.nonzero((scores > 0) & (scores + later[:, None] >= least[:, None]))
        kept = scores[items, places]
        if last:  # places follow the ids, so of equal scores the smaller ids stay
            order = np.lexsort((places, -kept, items))
            items, places, kept = items[order], places[order], kept[order]
            rank = np.arange(len(items)) - np.searchsorted(items, items)
            items, places, kept = items[rank < top], places[rank < top], kept[rank < top]
        new = {"items": (items, pa.int32()), "places": (places, pa.int32()), "scores": (kept, pa.int64())}
        columns = [pa.array([new[c][0]], pa.list_(new[c][1])) if c in new else bundles[c] for c in names]
        return pa.table(columns, names=names)

    return stage


def search(items: DataFrame, docs: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``.

    A term weighs the more the fewer documents hold it, and counts less for each further occurrence and in
    long documents.  All scores are integers.  Equal scores go by ascending id; documents that score 0 are not
    listed.  Items without a known term have no row, and equal rows of ``items`` count once.  NULL and empty
    texts hold no terms; repeated documents each take a rank; other columns are ignored.
    """
    terms = materialize(item_terms(items), "item_terms")
    index = materialize(index_documents(docs, terms, id_col, text_col), "term_index")
    blocks = index.where(F.col("term").isNull())
    sizes = blocks.agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n))
    ).first()
    documents, all_terms = sizes[0] or 0, sizes[1] or 0

    known = index.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    share = F.col("df") / F.lit(float(max(documents, 1)))
    weight = F.floor(F.lit(1000.0) * F.ln(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owner = sum((share > s).cast("int") for s in OWNER_SHARES)
    uses = materialize(
        terms.join(known, "term").select(
            F.floor(F.col("number") / BUNDLE_ITEMS).alias("bundle"), (F.col("number") % BUNDLE_ITEMS).cast("int").alias("item"),
            "term", "times", weight.alias("weight"), owner.alias("owner"),
        ),
        "term_uses",
    )
    # Owners' shares of an item's score, to tell what an accumulator can still gain: at most four per item.
    bounds = uses.groupBy("bundle", "item", "owner").agg((F.sum(F.col("times") * F.col("weight")) * MOST).alias("most"))
    bundles = bounds.groupBy("bundle").agg(F.collect_list(F.struct("item", "owner", "most")).alias("bounds"))
    routes = uses.groupBy("bundle", "term", "owner", "weight").agg(F.collect_list(F.struct("item", "times")).alias("uses"))

    highest = uses.agg(F.max("bundle")).first()[0]
    nothing = F.array().cast("array<int>")
    travelling = (
        blocks.select("block", "ids", F.col("counts").alias("lengths"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(highest or 0).cast("long"))).alias("bundle"))
        .join(bundles, "bundle")
        .select("bundle", "block", "ids", "lengths", "bounds", nothing.alias("items"), nothing.alias("places"), F.array().cast("array<bigint>").alias("scores"))
    )
    postings = index.where(F.col("term").isNotNull()).select("block", "term", "places", "counts")
    for number in range(len(OWNER_SHARES) + 1):
        owned = postings.join(routes.where(F.col("owner") == number), "term").select(
            F.col("bundle").alias("to_bundle"), F.col("block").alias("to_block"), "weight", "uses", "places", "counts"
        )
        stage = _owner_stage(number, top, documents, all_terms, travelling.schema)
        travelling = travelling.groupBy("bundle", "block").cogroup(owned.groupBy("to_bundle", "to_block")).applyInArrow(stage, travelling.schema)

    found = travelling.select("bundle", "ids", F.inline(F.arrays_zip("items", "places", "scores"))).select(
        (F.col("bundle") * BUNDLE_ITEMS + F.col("items")).alias("number"),
        F.get("ids", F.col("places")).alias("doc_id"), F.col("scores").alias("score"),
    )
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    best = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(terms.select("number", "item_id").distinct(), "number").select("item_id", "rank", "doc_id", "score")
