"""Fingerprints made of the words that follow common words, using only built-in functions.

Articles and prepositions are frequent in running prose and rare in menus and advertisements, so the
short chains of content words after them describe what a document says (Theobald, Siddharth and
Paepcke, "SpotSigs: robust and efficient near duplicate detection in large web collections", SIGIR 2008).
"""

from dataclasses import dataclass
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mailtremor.functions.arrays import evaluate_once
from mailtremor.llm.classes import with_connected_components
from mailtremor.operators.joins import (
    HotKeys,
    build_bloom_filter,
    broadcast_if_small,
    skew_join_summary,
)
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

JACCARD_THRESHOLD = 0.8

# Articles, pronouns, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an the this that it of to in on at by for from with and as is are was were be been has have had not
    der die das den dem des ein eine sich von zu mit auf für im und als ist sind war nicht
    le la les un une du au qui que de en dans par pour sur avec et est sont pas
    el los las lo una del al se su por para con y es son no
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9
_INITIAL_CANDIDATES = 8
_PARITY_WORDS = 4
_BANDS = 64
# The share of signatures seen after each pass, in multiples of the share that a match may lack.
_PASS_ENDS = (1.75, 3, 5)


@dataclass(frozen=True)
class SpotSigs:
    """A signature is one of the `anchors` and the next `chain` other words, taking every `distance`-th.

    Any other word starts a chain of its own unless an anchor is among the `reach` words before it. So lists
    and unlisted languages are covered wherever they lie, and one more anchor takes at most `reach` chains away.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    reach: int = 4

    def signatures(self, text: Column | str) -> Column:
        """The sorted, distinct 64-bit hashes of a text's signatures. Case and punctuation do not matter.

        The start of a text is an anchor too. If a text has no word, it is its own signature. A null or
        empty text has none.
        """
        text = coalesce(text, lit(""))
        wordless = array_compact(array(when(text != "", xxhash64(text))))
        return evaluate_once(
            regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0),
            lambda words: when(size(words) == 0, wordless).otherwise(
                self._of_words(words)
            ),
        )

    def _of_words(self, words: Column) -> Column:
        def chains(places: Column, content: Column) -> Column:
            def after(seen: Column) -> list[Column]:
                return [
                    get(content, seen + (step * self.distance - 1))
                    for step in range(1, self.chain + 1)
                ]

            def out_of_reach(place: Column) -> Column:
                return coalesce(
                    *(get(places, place - back) for back in range(self.reach + 1))
                ).isNull()

            # The anchor at place p that has n anchors before it has p - n content words before it.
            anchored = transform(
                array_compact(places), lambda p, n: xxhash64(words[p], *after(p - n))
            )
            others = array_compact(
                transform(places, lambda anchor, p: when(anchor.isNull(), p))
            )
            unanchored = transform(
                others, lambda p, seen: when(out_of_reach(p), xxhash64(*after(seen)))
            )
            opening = xxhash64(*after(lit(0)))
            return concat(anchored, array_compact(unanchored), array(opening))

        hashes = evaluate_once(
            transform(
                words, lambda word, place: when(word.isin(sorted(self.anchors)), place)
            ),
            lambda places: evaluate_once(
                F.filter(words, lambda _, p: places[p].isNull()),
                lambda rest: chains(places, rest),
            ),
        )
        return sort_array(array_distinct(hashes))


def fingerprint(signatures: Column | str) -> Column:
    """A set of signatures as text: sixteen hexadecimal digits for each."""
    return lower(
        array_join(transform(signatures, lambda each: lpad(F.hex(each), 16, "0")), "")
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """The share of two sets' signatures that both have; 1 if neither has any."""
    total = size(left) + size(right)
    shared = size(array_intersect(left, right))
    return coalesce(
        evaluate_once(shared, lambda common: try_divide(common, total - common)),
        lit(1.0),
    )


def length_partition(length: Column, threshold: float = JACCARD_THRESHOLD) -> Column:
    """Number the lengths of sets so that two sets can only match in the same or adjacent partitions."""
    return floor(ln(greatest(length, lit(1))) / (_EPSILON - log(threshold)))


def is_jaccard_match(
    left: Column | str, right: Column | str, threshold: float = JACCARD_THRESHOLD
) -> Column:
    """Whether `jaccard` reaches `threshold`. The sets are compared only if their lengths allow it."""
    shorter = least(size(left), size(right))
    longer = greatest(size(left), size(right))
    adjacent = (
        length_partition(longer, threshold) - length_partition(shorter, threshold) <= 1
    )
    return (
        adjacent
        & (shorter >= (threshold - _EPSILON) * longer)
        & (jaccard(left, right) >= threshold)
    )


def parities(signatures: Column | str) -> Column:
    """A set in 256 bits. Each signature flips one of them, so those that two sets share cancel out."""

    def word(number: int) -> Column:
        own = F.filter(
            signatures, lambda each: pmod(shiftright(each, 6), _PARITY_WORDS) == number
        )
        zero, one = (lit(value).cast("long") for value in (0, 1))
        flips = transform(
            own,
            lambda each: call_function("shiftleft", one, pmod(each, 64).cast("int")),
        )
        return aggregate(flips, zero, lambda bits, flip: bits.bitwiseXOR(flip))

    return array(*map(word, range(_PARITY_WORDS)))


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """From the `parities` of two sets, a lower bound on the signatures that only one of them has."""
    return sum(
        bit_count(left[word].bitwiseXOR(right[word])) for word in range(_PARITY_WORDS)
    )


def cluster_by_signatures(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    scheme: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Each row's `doc_id` and `component_id`: the smallest id that a chain of `matches` leads to.

    The result is exact. Null and empty texts are one class. A repeated row comes back repeated, and a
    class without any id has a null `component_id`.

    Signatures are stored once, and sets with too many that no other has go no further. The remaining
    sets meet in an inverted index of their rarest signatures, by length partition. Each list's members
    are first compared with one leader, which unites a group of near copies in linear work. Those who are
    then outside a list's largest class try a few partners, and only if they stay outside all the others.
    A pair is ruled out where it meets, without fetching its sets, if their `parities` differ too much.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    workspace = Workspace(documents.sparkSession)
    signed = documents.select("doc_id", scheme.signatures("text").alias("signatures"))
    signed = materialize(
        signed.withColumns(
            {"set_id": xxhash64("signatures"), "size": size("signatures")}
        )
    )
    sets = _prune_unmatchable_sets(signed, threshold)
    signed = materialize(signed.select("doc_id", "set_id"))
    workspace.keep_only(signed, sets)
    groups = signed.groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("count")
    )
    components = with_connected_components(
        groups, "set_id", _find_match_edges(sets, threshold)
    )
    classes = skew_join_summary(signed, components, "set_id", spread_by="doc_id")
    workspace.keep_only(classes)
    return classes.select("doc_id", "component_id")


def _prune_unmatchable_sets(signed: DataFrame, threshold: float) -> DataFrame:
    """The distinct sets, without those that are shown to share too few signatures to match another.

    A match has at least `threshold` of a set's signatures. Each pass takes some bands of the hash values
    and deducts the signatures that only one remaining set has. Most sets without a match are out after
    the first, so the greater part of their signatures is never shuffled.
    """
    remaining = signed.selectExpr("set_id", "size", "size AS shareable").distinct()
    rows = signed
    ends = {min(_BANDS, 1 + int(_BANDS * (1 - threshold) * end)) for end in _PASS_ENDS}
    for start, end in pairwise([0, *sorted(ends)]):
        unshared = (
            rows.select("set_id", explode("signatures").alias("signature"))
            .filter(pmod("signature", _BANDS).between(start, end - 1))
            .groupBy("signature")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id"))
            .filter("set_id = last_set_id")
            .groupBy("set_id")
            .count()
        )
        remaining = materialize(
            remaining.join(unshared, "set_id", "left")
            .selectExpr("set_id", "size", "shareable - coalesce(count, 0) AS shareable")
            .filter(col("shareable") >= (threshold - _EPSILON) * col("size"))
        )
        rows = build_bloom_filter(remaining, "set_id")(signed)
    sets = rows.groupBy("set_id").agg(first("signatures").alias("signatures"))
    return materialize(sets.join(remaining, "set_id", "left_semi"))


def _find_match_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Enough pairs of matching sets to connect all those that match."""
    index = materialize(_inverted_index(sets, threshold))
    leader = expr(
        "min(IF(indexed, struct(size, set_id, rest, parities), NULL)) AS leader"
    )
    lists, measured = materialize_and_measure(
        index.groupBy("list")
        .agg(leader, count("*").alias("count"))
        .filter("leader IS NOT NULL AND count > 1"),
        largest=F.max("count"),
    )
    long_lists = HotKeys.among(lists.select("list", "count"), measured["largest"])

    def candidates(many: DataFrame, few: DataFrame) -> DataFrame:
        pairs = long_lists.join(
            many,
            few.select("list", struct("*").alias("other")),
            "list",
            spread_by="set_id",
        )
        total = col("size") + col("other.size")
        needed = (threshold / (1 + threshold) - _EPSILON) * total
        # If this is the first signature that two sets share, only the rest of either can add to their overlap.
        pairs = pairs.filter(
            (col("label") != col("other.label"))
            & (least("rest", "other.rest") >= needed)
        )
        pairs = pairs.filter(
            total
            - symmetric_difference_lower_bound(col("parities"), col("other.parities"))
            >= 2 * needed
        )
        return pairs.selectExpr("set_id AS a", "other.set_id AS b")

    alone = {"label": col("set_id")}
    with_leaders = candidates(
        index.withColumns(alone), lists.select("list", "leader.*").withColumns(alone)
    )
    links = materialize(_verify_candidate_pairs(with_leaders, sets, threshold))

    for partners in (_INITIAL_CANDIDATES, None):
        members = _filter_unresolved_postings(index, sets, links)
        # Classes only merge, so a list that is in one class stays so.
        index = members.select(index.columns)
        strays = members.filter("label <> largest.label")
        if partners:
            members = members.filter(
                pmod(xxhash64("list", "set_id"), col("count")) < partners
            )
        undecided = candidates(members, strays.filter("indexed")).union(
            candidates(members.filter("indexed"), strays.filter("NOT indexed"))
        )
        links = links.union(
            materialize(_verify_candidate_pairs(undecided, sets, threshold))
        )
    return links


def _filter_unresolved_postings(
    index: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """The entries of the lists that `links` leave in several classes, with their `label` and the list's `largest`."""
    labels = with_connected_components(
        sets.selectExpr("set_id", "set_id AS first_id"), "set_id", links
    )
    members = materialize(
        index.join(labels.selectExpr("set_id", "component_id AS label"), "set_id")
    )
    mixed_lists = (
        members.groupBy("list", "label")
        .count()
        .groupBy("list")
        .agg(
            expr("max(struct(count, label)) AS largest"), F.sum("count").alias("count")
        )
        .filter("largest.count < count")
    )
    return materialize(
        skew_join_summary(members, mixed_lists, "list", spread_by="set_id")
    )


def _inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """The `list` of each signature that could be the rarest that a set shares with a match.

    `rest` counts the set's signatures from that one to its commonest. A set is `indexed` where it could
    be the shorter of the two, and also visits the partition below its own, to meet shorter sets.
    """
    postings = sets.selectExpr(
        "set_id", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    shared = postings.groupBy("signature").count().filter("count > 1")
    commonest_first = Window.partitionBy("set_id").orderBy(desc("count"), "signature")
    as_shorter = col("rest") >= (2 * threshold / (1 + threshold) - _EPSILON) * col(
        "size"
    )
    return (
        skew_join_summary(postings, shared, "signature", spread_by="set_id")
        .withColumn("rest", row_number().over(commonest_first))
        .filter(col("rest") >= (threshold - _EPSILON) * col("size"))
        .join(
            sets.select("set_id", parities("signatures").alias("parities")).hint(
                "merge"
            ),
            "set_id",
        )
        .withColumn("below", explode(lit([0, 1])))
        .select(
            xxhash64(
                "signature", length_partition(col("size"), threshold) - col("below")
            ).alias("list"),
            *("set_id", "size", "rest", "parities"),
            ((col("below") == 0) & as_shorter).alias("indexed"),
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Those pairs of set ids `a` and `b` whose sets match. A set that is in many pairs is split over tasks."""
    pairs = joined = materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    paired = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) AS set_id").distinct(),
        max_rows=4_000_000,
    )
    sets = materialize(
        sets.select("set_id", "signatures").join(paired, "set_id", "left_semi")
    )
    for side, other in ("ab", "ba"):
        own = sets.selectExpr(f"set_id AS {side}", f"signatures AS of_{side}")
        joined = skew_join_summary(
            joined, pairs.groupBy(side).count().join(own, side), side, spread_by=other
        )
    return joined.filter(is_jaccard_match("of_a", "of_b", threshold)).select("a", "b")
