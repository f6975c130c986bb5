"""Document fingerprinting using I-Match (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common terms carry little information, and very rare ones are mostly typos and identifiers. Only the remaining
terms are hashed, so texts that differ only in excluded terms, word order or layout get the same fingerprint. The
lexicon is randomly partitioned into subsets that are hashed separately, so an edit changes only a few hashes.

A large cluster of near-duplicates makes all of its own terms common. Texts left with too few lexicon terms fall
back to a secondary lexicon that also includes the common terms.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    map_filter,
    map_zip_with,
    md5,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    shiftright,
    sort_array,
    str_to_map,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cupel.llm.frames import join_side, pack_columns, store, unpack_columns
from cupel.operators.frames import (
    MaterializedFrame,
    materialize,
    with_columns_evaluated_once,
)

# Lexicons up to this size are broadcast to every task, at about 16 bytes per term. Larger ones are joined.
MAX_BROADCAST_TERMS = 2_000_000
TERMS_PER_BUCKET = 8
# Minimum number and fraction of a text's terms that a lexicon must cover. Fewer terms would match by chance, and
# a smaller fraction would let a few edited words determine the whole fingerprint.
MIN_TERMS, MIN_SHARE = 5, 0.2


@dataclass(frozen=True)
class Lexicon:
    """The 64-bit hashes (``term``) of the terms in the IDF band, their count, and the common terms below the band."""

    terms: DataFrame
    size: int
    common: MaterializedFrame

    def with_fingerprints(
        self,
        docs: DataFrame,
        text: str = "text",
        name: str = "fingerprint",
        *,
        subsets: int = 32,
        seed: int = 0,
    ) -> DataFrame:
        """Add a fingerprint of each full text, with one hash of the sorted distinct terms per subset.

        The format is ``subset:hash,...``, with empty subsets omitted. The fingerprint depends only on the text,
        so identical texts get identical fingerprints. If the IDF band covers fewer than five of a text's terms,
        or less than a fifth of them, common terms are included. If that is still too few, all terms are used.
        A text with fewer than five terms in total gets a single hash of its raw content and matches only exact
        duplicates. Null is treated as an empty string.
        """
        if subsets < 1:
            raise ValueError("there must be at least one subset")
        text_or_empty = coalesce(text, lit(""))
        if self.size + self.common.count > MAX_BROADCAST_TERMS:
            joined = self._join(
                pack_columns(docs, text=text_or_empty, digest=unhex(md5(text_or_empty)))
            )
            selected_terms = _select_terms(
                col("text"), lambda _: col("in_band"), lambda _: col("common")
            )
            return unpack_columns(
                joined,
                **{
                    name: _compute_fingerprint(
                        col("text"), selected_terms, subsets, seed
                    )
                },
            )

        suffix = uuid.uuid4().hex
        text_col = f"text_{suffix}"
        band_col = f"lexicon_{suffix}"
        common_col = f"lexicon_common_{suffix}"
        selected_terms = _select_terms(
            col(text_col),
            _make_term_filter(band_col, self.size),
            _make_term_filter(common_col, self.common.count),
        )
        hash_tables = {
            band_col: _build_hash_table(self.terms, self.size),
            common_col: _build_hash_table(*self.common),
        }
        # A lambda cannot contain a subquery. When the tables are added on top of already evaluated columns, Spark
        # inlines the subqueries into the lambdas instead of copying their results into every row.
        docs_with_tables = with_columns_evaluated_once(
            docs, {text_col: text_or_empty}
        ).withColumns(hash_tables)
        return docs_with_tables.withColumn(
            name, _compute_fingerprint(col(text_col), selected_terms, subsets, seed)
        ).drop(text_col, *hash_tables)

    def _join(self, rows: DataFrame) -> DataFrame:
        doc_terms = rows.select(
            "digest", explode(_hash_terms(col("text"))).alias("term")
        )
        vocabulary = self.terms.withColumn("band", lit(True)).union(
            self.common.rows.withColumn("band", lit(False))
        )
        band_terms, common_terms = (
            collect_set(when(col("band") == is_in_band, col("term")))
            for is_in_band in (True, False)
        )
        matched_terms = (
            doc_terms.join(materialize(vocabulary), "term")
            .groupBy("digest")
            .agg(band_terms, common_terms)
        )
        return rows.join(
            materialize(matched_terms.toDF("digest", "in_band", "common")),
            "digest",
            "left",
        )


def fit_lexicon(
    docs: DataFrame, *, min_idf: float = math.log(5), max_idf: float = math.log(10_000)
) -> Lexicon:
    """Build a lexicon of the terms whose IDF lies in the band from ``min_idf`` to ``max_idf``.

    IDF is ln(document count / document frequency), computed over distinct texts. A term is a lower-cased run of
    letters, marks and digits. By default it must appear in at most a fifth and at least a ten-thousandth of the
    documents, which bounds the lexicon size as the corpus grows. More common terms are stored separately, and
    terms that appear in only one document are always excluded. Rows with identical texts count as one document,
    and null and empty texts together count as one document with no terms.
    """
    if min_idf > max_idf:
        raise ValueError("the band is empty")
    texts = docs.select("text", xxhash64(coalesce("text", lit(""))).alias("digest"))
    digest_counts, num_docs = store(
        texts.groupBy("digest").agg(count("*").alias("copies"))
    )
    # Weight each row by 1 / copies so that duplicates count once, without shuffling the texts to deduplicate them.
    doc_frequencies = (
        texts.join(
            join_side(store(digest_counts.filter("copies > 1"))), "digest", "left"
        )
        .select(explode(_hash_terms(col("text"))).alias("term"), "copies")
        .groupBy("term")
        .agg(rint(F.sum(1 / coalesce("copies", lit(1)))).alias("count"))
    )
    idf = log(lit(float(num_docs)) / col("count"))
    vocabulary = materialize(
        doc_frequencies.filter((col("count") > 1) & (idf <= max_idf))
    )
    band_terms, common_terms = (
        store(vocabulary.filter(condition).select("term"))
        for condition in (idf >= min_idf, idf < min_idf)
    )
    return Lexicon(*band_terms, common_terms)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, from 0 to 1, over the subsets present in either fingerprint."""
    subset_matches = map_zip_with(
        str_to_map(left),
        str_to_map(right),
        lambda _, left_hash, right_hash: left_hash == right_hash,
    )
    return F.size(map_filter(subset_matches, lambda _, is_match: is_match)) / F.size(
        subset_matches
    )


def _hash_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _select_terms(
    text: Column,
    get_band_terms: Callable[[Column], Column],
    get_common_terms: Callable[[Column], Column],
) -> Column:
    """Select a text's in-band terms. If too few, fall back to in-band plus common terms, then to all terms."""

    def select_from(terms: Column) -> Column:
        def null_if_too_few(candidate_terms: Column) -> Column:
            return when(
                F.size(candidate_terms)
                >= greatest(lit(MIN_TERMS), MIN_SHARE * F.size(terms)),
                candidate_terms,
            )

        def apply_fallbacks(band_terms: Column) -> Column:
            return coalesce(
                null_if_too_few(band_terms),
                _evaluate_once(
                    concat(band_terms, get_common_terms(terms)), null_if_too_few
                ),
                terms,
            )

        return _evaluate_once(get_band_terms(terms), apply_fallbacks)

    return _evaluate_once(_hash_terms(text), select_from)


def _build_hash_table(terms: DataFrame, size: int) -> Column:
    """Build an array of term buckets as a scalar subquery, so that texts can be filtered without a shuffle."""
    nonempty_buckets = terms.groupBy(_bucket_index(col("term"), size).alias("id")).agg(
        collect_list("term").alias("terms")
    )
    all_buckets = terms.sparkSession.range(_bucket_count(size)).join(
        nonempty_buckets, "id", "left"
    )
    return all_buckets.select(
        sort_array(collect_list(struct("id", "terms")))["terms"]
    ).scalar()


def _make_term_filter(table: str, size: int) -> Callable[[Column], Column]:
    return lambda terms: F.filter(
        terms, lambda term: array_contains(get(table, _bucket_index(term, size)), term)
    )


def _bucket_count(size: int) -> int:
    return size // TERMS_PER_BUCKET + 1


def _bucket_index(term: Column, size: int) -> Column:
    return pmod(term, lit(_bucket_count(size))).cast("int")


def _compute_fingerprint(
    text: Column, selected_terms: Column, num_subsets: int, seed: int
) -> Column:
    """Compute the fingerprint string. Subsets are ranges of seeded hashes, so one sort groups the terms by subset."""

    def format_fingerprint(sorted_hashes: Column) -> Column:
        def subset_at(index: Column) -> Column:
            return shiftright(
                (shiftright(get(sorted_hashes, index), 32) + (1 << 31)) * num_subsets,
                32,
            )

        def format_entries(starts: Column) -> Column:
            def format_entry(start: Column, entry_index: Column) -> Column:
                subset_hashes = F.slice(
                    sorted_hashes,
                    start + 1,
                    coalesce(get(starts, entry_index + 1), F.size(sorted_hashes))
                    - start,
                )
                return concat_ws(":", subset_at(start), F.hex(xxhash64(subset_hashes)))

            return array_join(transform(starts, format_entry), ",")

        indices = sequence(lit(0), F.size(sorted_hashes) - 1)
        subset_starts = F.filter(
            indices, lambda index: ~subset_at(index).eqNullSafe(subset_at(index - 1))
        )
        return when(
            F.size(sorted_hashes) >= MIN_TERMS,
            _evaluate_once(subset_starts, format_entries),
        )

    seeded_hashes = transform(selected_terms, lambda term: xxhash64(lit(seed), term))
    return coalesce(
        _evaluate_once(sort_array(seeded_hashes), format_fingerprint),
        concat(lit("text:"), md5(text)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), func)[0]
