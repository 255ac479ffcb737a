"""SimHash fingerprints (Charikar, 2002), and the search for those that differ in few bits.

The search uses the permuted tables of Manku, Jain and Das Sarma (2007). Fingerprints that differ
in at most ``radius`` bits agree in all but ``radius`` of their blocks, so they share a bucket in
one of the tables that are keyed by such a choice of blocks. Only built-in functions are used.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewake.llm.expressions import bind, chunk_array, null_to_empty
from releasewake.operators.graphs import symmetrize_edges
from releasewake.operators.joins import lookup, bloom_prefilter
from releasewake.sources.scratch import Checkpoint, materialize

BITS = 64
TERM_WORDS = 2
RADIUS = 3
KEY_BLOCKS = 3
BUCKET_SIZE = 2048

# Longer terms tend to be rarer, so a term gets one vote for every few bytes.
_BYTES_PER_VOTE = 4
_MAX_VOTES = 4
# Votes are added up eight at a time, in the bytes of a long. So many terms cannot overflow a byte.
_TERMS_PER_CHUNK = 255 // _MAX_VOTES
_BYTE_LSB_MASK = 0x0101010101010101
_SIGN_BIT = -(2**63)


def simhash(text: Column | str, term_words: int = TERM_WORDS) -> Column:
    """The 64-bit fingerprint of a whole text; 0 if it is null or has no words.

    Terms are the runs of ``term_words`` words in lower case, or all words of a shorter text. Each
    occurrence votes for the bits of its hash with a weight of 1 to 4 by its length, and a bit is
    set if it wins more than half of the weight. No weight depends on the rest of the corpus, so
    fingerprints from different runs can be compared.
    """

    def terms(words: Column) -> Column:
        def term(_: Column, position: Column) -> Column:
            joined = F.concat_ws(
                " ", *(F.get(words, position + n) for n in range(term_words))
            )
            return bind(joined, _weighted_hash)

        n_terms = F.greatest(F.size(words) - term_words + 1, F.lit(1))
        return F.transform(F.slice(words, 1, n_terms), term)

    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\S+"), 0)
    return bind(bind(words, terms), _majority_bits)


def hamming_distance(left: Column, right: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_similar_pairs(
    rows: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """All pairs of distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Returns ``fingerprint``, the greater ``neighbour`` and their ``distance``. A fingerprint stands
    for all rows that have it, so copies form no pairs. Nulls are ignored.

    Args:
        key_blocks: The number of blocks in a table's key. More give longer keys and emptier
            buckets, but more tables: ``C(radius + key_blocks, radius)``.
        bucket_size: Fuller buckets are split further. This does not change the result.
    """
    own = F.col("fingerprint")
    other = F.col("neighbour")
    return (
        _neighbour_lists(rows, radius, key_blocks, bucket_size)
        .select(
            own, F.explode(F.filter("neighbours", lambda n: n > own)).alias("neighbour")
        )
        .distinct()
        .withColumn("distance", hamming_distance(own, other))
    )


def with_nearest_neighbours(
    docs: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add to rows of ``doc_id`` and ``fingerprint`` their class and all links within ``radius``.

    Two rows are linked if their fingerprints differ in at most ``radius`` bits. They then share a
    class, or each one's class lists the other's. The new columns, null for a null fingerprint:

    - ``class_id``: the smallest id with the same fingerprint.
    - ``nearest_class_id``, ``nearest_distance``: the first of the linked classes, if there is one.
    - ``n_links``: the number of other rows that the row is linked to, its copies included.
    - ``linked_classes``: the ``distance``, ``fingerprint`` and ``class_id`` of every linked class,
      sorted by these. Copies do not repeat the list: it is null unless the row's id is the class's.
    """
    own = F.col("fingerprint")
    linked = F.col("linked_classes")
    added = {
        "class_id": F.col("class_id"),
        "nearest_class_id": F.get(linked, 0)["class_id"],
        "nearest_distance": F.get(linked, 0)["distance"],
        "n_links": F.col("n_rows") - 1 + F.coalesce("n_linked_rows", F.lit(0)),
        "linked_classes": F.coalesce(linked, F.array()),
    }
    saved = materialize(docs.drop(*added))
    classes = materialize(
        saved.groupBy(own).agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")
        )
    )
    pairs = find_similar_pairs(classes, radius, key_blocks, bucket_size).toDF(
        "src", "dst", "distance"
    )
    around = (
        symmetrize_edges(pairs)
        .join(classes, F.col("dst") == own)
        .groupBy("src")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", own, "class_id"))),
            F.sum("n_rows"),
        )
        .toDF("fingerprint", "linked_classes", "n_linked_rows")
    )
    found = (
        classes.join(around, "fingerprint", "left")
        .withColumns(added)
        .select(own, *added)
    )
    rows = saved.select("doc_id", own, F.struct("*").alias("row"))
    return (
        lookup(rows, found, "fingerprint", "left")
        .withColumn(
            "linked_classes",
            F.when(F.col("doc_id").eqNullSafe(F.col("class_id")), linked),
        )
        .select("row.*", *added)
    )


def _weighted_hash(term: Column) -> Column:
    votes = F.least(F.ceil(F.octet_length(term) / _BYTES_PER_VOTE), F.lit(_MAX_VOTES))
    return F.struct(F.xxhash64(term).alias("hash"), votes.alias("votes"))


def _majority_bits(terms: Column) -> Column:
    def byte_sums(chunk: Column, shift: int) -> Column:
        def add(sums: Column, term: Column) -> Column:
            bits = F.shiftrightunsigned(term["hash"], shift).bitwiseAND(_BYTE_LSB_MASK)
            return sums + bits * term["votes"]

        # Starting from the smallest long leaves the highest byte its full range.
        return F.aggregate(chunk, F.lit(_SIGN_BIT), add).bitwiseXOR(_SIGN_BIT)

    def add_chunk(votes: Column, sums: Column) -> Column:
        def add(total: Column, bit: Column) -> Column:
            byte = F.call_function(
                "shiftright", F.get(sums, bit % 8), bit.bitwiseAND(56)
            )
            return total + byte.bitwiseAND(255)

        return F.transform(votes, add)

    def decide(weight: Column) -> Column:
        sums = F.transform(
            chunk_array(terms, _TERMS_PER_CHUNK),
            lambda chunk: F.array(*(byte_sums(chunk, shift) for shift in range(8))),
        )
        votes = F.aggregate(sums, F.array_repeat(zero, BITS), add_chunk)
        return F.aggregate(
            F.reverse(votes),
            zero,
            lambda bits, won: F.shiftleft(bits, 1).bitwiseOR(
                (2 * won > weight).cast("bigint")
            ),
        )

    zero = F.lit(0).cast("bigint")
    return bind(
        F.aggregate(terms, zero, lambda total, term: total + term["votes"]), decide
    )


def _neighbour_lists(
    rows: DataFrame, radius: int, key_blocks: int, bucket_size: int
) -> DataFrame:
    """Rows of a ``fingerprint`` and some of its ``neighbours``, which together list all of them.

    A table is given by the ``mask`` of its key bits, which orders fingerprints as moving these
    blocks to the front would. The members of an overfull bucket agree in those bits, so the same
    argument splits it by blocks of the remaining ones, until every bucket is small.
    """
    if not (radius >= 0 and key_blocks >= 1 and radius + key_blocks <= BITS):
        raise ValueError(f"The radius and the key blocks must fit into {BITS} bits.")
    if bucket_size < 2**radius:
        raise ValueError("A bucket must be able to hold 2 ** radius fingerprints.")
    own, size = F.col("fingerprint"), F.col("count")
    tables = F.array(
        *(F.lit(mask).cast("bigint") for mask in _table_masks(radius, key_blocks))
    )
    entries = rows.select(own).dropna().distinct().withColumn("mask", F.explode(tables))
    levels = []
    while True:
        keyed = entries.withColumn(
            "bucket", F.xxhash64("mask", own.bitwiseAND(F.col("mask")))
        )
        sizes = Checkpoint(
            keyed.groupBy("bucket").count().filter(size > 1),
            n_overfull=F.count(F.when(size > bucket_size, 1)),
        )
        levels.append(
            materialize(
                lookup(
                    bloom_prefilter(keyed, sizes.rows, "bucket"), sizes.rows, "bucket"
                )
            )
        )
        sizes.discard()
        if sizes.totals["n_overfull"] == 0:
            break
        wider = F.explode(_extend_masks(F.col("mask"), radius + 1)).alias("wider")
        overfull = levels[-1].filter(size > bucket_size).select(own, wider)
        entries = overfull.distinct().toDF("fingerprint", "mask")

    def with_neighbours(member: Column) -> Column:
        close = F.filter(
            "members", lambda other: hamming_distance(member, other) <= radius
        )
        others = F.array_remove(close, member)
        return F.struct(member.alias("fingerprint"), others.alias("neighbours"))

    return (
        reduce(lambda done, level: done.union(level), levels)
        .filter(size <= bucket_size)
        .groupBy("bucket")
        .agg(F.collect_list(own).alias("members"))
        .select(F.inline(F.transform("members", with_neighbours)))
        .filter(F.size("neighbours") > 0)
    )


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    """The bits in each choice of ``key_blocks`` blocks, as signed longs."""
    n_blocks = radius + key_blocks
    bits = [*(1 << bit for bit in range(BITS - 1)), _SIGN_BIT]
    blocks = [sum(bits[number::n_blocks]) for number in range(n_blocks)]
    return [sum(chosen) for chosen in combinations(blocks, key_blocks)]


def _extend_masks(mask: Column, n_blocks: int) -> Column:
    """Deal the bits outside a mask into blocks, and add each block to the mask in turn."""
    bits = F.array(*(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(BITS)))

    def with_block(free: Column, number: int) -> Column:
        block = F.filter(free, lambda _, position: position % n_blocks == number)
        return F.aggregate(block, mask, lambda wider, bit: wider.bitwiseOR(bit))

    return bind(
        F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0),
        lambda free: F.array(*(with_block(free, number) for number in range(n_blocks))),
    )
