"""Match products across name changes, id changes and typos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import sum_columns, total_sales
from tillstar.functions.text import plain_words
from tillstar.operators.codes import collision_free_hash
from tillstar.operators.components import group_by_shared_keys
from tillstar.operators.joins import (
    Lookup,
    group_and_look_up,
    look_up,
    repartition_for_fanout,
    union_all,
)
from tillstar.operators.sieve import filter_possible_matches
from tillstar.operators.similarity import with_edit_patterns
from tillstar.operators.star import PRODUCT
from tillstar.schema import FEED_FIELDS
from tillstar.scratch import materialize, materialize_all

# A typo candidate's score is the fraction of matching characters, plus a bonus each for a matching brand and category.
# Short names therefore need matching attributes, and "pan" never matches "pen".
MIN_TYPO_SCORE = 0.875
ATTRIBUTE_BONUS = 0.1
# Suffix of a normalised name (no spaces) that indicates a new version of the same product.
VERSION_SUFFIX = "((mk|mark|v|ver|version|gen|rev)([0-9]+|[ivx]+))+"


def group_product_ids(sales: DataFrame) -> DataFrame:
    """Group product ids into connected components by shared name and brand, with each group's revenue."""
    variants = materialize(
        sales.groupBy("product_id", "product_name", "brand").agg(total_sales())
    )
    keys = variants.filter("product_name != '' AND brand IS NOT NULL").drop(
        "total_sales"
    )
    components = group_by_shared_keys(
        variants.groupBy("product_id").agg(*sum_columns("total_sales")),
        "product_id",
        keys,
    )
    groups = components.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("total_sales").alias("group_sales"),
    )
    products = look_up(
        components, Lookup(materialize(groups), ["component"]), spread_by="product_id"
    )
    return products.select("product_id", "group_id", "group_size", "group_sales")


def _with_normalised_columns(products: DataFrame, key: str) -> DataFrame:
    """Add the name's ``words`` and the normalised name (``plain``), brand (``maker``) and category (``shelf``)."""
    columns = {
        target: F.array_join(plain_words(source), "")
        for target, source in (("maker", "brand"), ("shelf", "category"))
    }
    columns["words"] = plain_words("product_name")
    return (
        repartition_for_fanout(products, key)
        .withColumns(columns)
        .withColumn("plain", F.array_join("words", ""))
    )


def _build_name_keys(
    products: DataFrame, *columns: str, match_types: Sequence[str]
) -> DataFrame:
    """Build each product's blocking keys: ``key``, ``match_type`` and a ranking penalty, ``doubt``."""

    def select_keys(
        match_type: str, df: DataFrame, penalty: Column, *key_parts: Column | str
    ) -> DataFrame:
        key_columns = (
            F.xxhash64(*key_parts).alias("key"),
            F.lit(match_type).alias("match_type"),
            penalty.alias("doubt"),
        )
        return df.select(*columns, *key_columns)

    named = products.filter("plain != ''")
    # Digits distinguish product models, so they must be identical in a typo match.
    patterns = with_edit_patterns(
        named.withColumn("digits", F.regexp_replace("plain", "[^0-9]+", "")), "plain"
    )
    key_specs = {
        "exact": (products, F.lit(0), F.to_json(F.struct(*PRODUCT.attributes))),
        "spelling": (named, F.lit(1), "plain"),
        "typo": (patterns, F.size("words") + 1, "digits", "before", "after"),
    }
    return union_all(
        select_keys(match_type, *key_specs[match_type]) for match_type in match_types
    )


def _build_stem_keys(feed_products: DataFrame) -> DataFrame:
    """Build keys for each feed name with trailing words removed, to join to the catalogue's ``spelling`` keys."""
    prefixes = feed_products.filter("size(words) > 1").withColumn(
        "kept", F.expr("explode(sequence(1, size(words) - 1))")
    )
    return prefixes.selectExpr(
        "row_no",
        "maker",
        "xxhash64(array_join(slice(words, 1, kept), '')) AS key",
        "'extended_name' AS match_type",
        "size(words) - kept + 1 AS doubt",
    )


def _build_lookup_keys(keys: DataFrame) -> DataFrame:
    """Explode each feed product's name keys into one row per candidate brand."""
    brands = F.posexplode(
        F.array("maker", F.when(F.col("maker") == "", "*").otherwise(""))
    )
    return keys.select(
        "row_no", "key", "match_type", "doubt", brands.alias("brand_doubt", "maker")
    )


def _build_catalogue_index(
    catalogue: DataFrame, probe_keys: DataFrame, match_types: Sequence[str]
) -> DataFrame:
    """Map each probed key and brand to its warehouse product, dropping ambiguous entries.

    Every product is also indexed under the wildcard brand ``*``, for feed rows without a brand. The prefilter is
    approximate, so the index may include a few keys that are not in ``probe_keys``.
    """
    hashed = catalogue.withColumn("spelling", F.xxhash64("plain", "maker"))
    keys = _build_name_keys(
        hashed, PRODUCT.key, "spelling", "maker", match_types=match_types
    )
    return (
        filter_possible_matches(keys, probe_keys, ["key"])
        .withColumn("maker", F.explode(F.array("maker", F.lit("*"))))
        .groupBy("key", "maker")
        .agg(
            F.min(PRODUCT.key).alias(PRODUCT.key),
            (F.min("spelling") == F.max("spelling")).alias("unique"),
        )
        .filter("unique")
        .drop("unique")
    )


def _verify_candidates(
    candidates: DataFrame, feed_products: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Filter candidates by comparing full names and attributes, since a shared blocking key is not sufficient."""
    attributes_sql = "struct(plain, maker, shelf)"
    lookups = (
        Lookup(
            feed_products.selectExpr("row_no", f"{attributes_sql} AS sent"), ["row_no"]
        ),
        Lookup(
            catalogue.selectExpr(PRODUCT.key, f"{attributes_sql} AS known"),
            [PRODUCT.key],
        ),
    )
    similarity = F.expr("1 - 1 / greatest(length(sent.plain), length(known.plain), 1)")
    attribute_matches = sum(
        F.expr(f"int(sent.{field} = known.{field} AND sent.{field} != '')")
        for field in ("maker", "shelf")
    )
    is_version = F.expr("substring(sent.plain, length(known.plain) + 1)").rlike(
        f"^{VERSION_SUFFIX}$"
    )
    categories_compatible = F.expr(
        "sent.shelf = known.shelf OR '' IN (sent.shelf, known.shelf)"
    )
    is_match = (
        F.when(
            F.col("match_type") == "typo",
            similarity + ATTRIBUTE_BONUS * attribute_matches >= MIN_TYPO_SCORE,
        )
        .when(
            F.col("match_type") == "extended_name", is_version & categories_compatible
        )
        .otherwise(True)
    )
    return look_up(materialize(candidates), *lookups, spread_by="row_no").filter(
        is_match
    )


def _find_best_matches(
    keys: DataFrame,
    feed_products: DataFrame,
    catalogue: DataFrame,
    match_types: Sequence[str],
) -> DataFrame:
    """Return each feed product's lowest-penalty match as ``hit``, using catalogue keys of the given types."""
    index = materialize(_build_catalogue_index(catalogue, keys, match_types))
    probe_keys = materialize(
        _build_lookup_keys(filter_possible_matches(keys, index, ["key"]))
    )
    matches = _verify_candidates(
        look_up(probe_keys, Lookup(index, ["key", "maker"]), spread_by="row_no"),
        feed_products,
        catalogue,
    )
    best_match = F.min(F.struct("doubt", "brand_doubt", PRODUCT.key, "match_type"))
    return matches.groupBy("row_no").agg(best_match.alias("hit"))


def _match_by_name(valid_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct feed products, each with the ``product_key`` and ``match_type`` of its best match."""
    distinct_products = valid_rows.groupBy(*PRODUCT.identity).agg(
        F.min("row_no").alias("row_no")
    )
    stored = (
        PRODUCT.from_stored(products)
        .groupBy(*PRODUCT.attributes)
        .agg(F.min(PRODUCT.key).alias(PRODUCT.key))
    )
    feed_products, catalogue = materialize_all(
        _with_normalised_columns(distinct_products, "row_no"),
        _with_normalised_columns(stored, PRODUCT.key),
    )
    strict_match_types = "exact", "spelling"
    keys = _build_name_keys(
        feed_products, "row_no", "maker", match_types=strict_match_types
    )
    strict_matches = materialize(
        _find_best_matches(keys, feed_products, catalogue, strict_match_types)
    )
    # Exact and spelling matches always rank first, so generate typo keys only for the unmatched names.
    unmatched = materialize(
        repartition_for_fanout(feed_products, "row_no").join(
            strict_matches, "row_no", "left_anti"
        )
    )
    keys = _build_name_keys(
        unmatched, "row_no", "maker", match_types=["typo"]
    ).unionByName(_build_stem_keys(unmatched))
    best_matches = strict_matches.unionByName(
        _find_best_matches(keys, unmatched, catalogue, ["spelling", "typo"])
    )
    return materialize(
        feed_products.join(best_matches.select("row_no", "hit.*"), "row_no", "left")
    )


def _fill_unmatched_by_source_id(name_matches: DataFrame) -> DataFrame:
    """Fill missing product keys from named products with the same source id and brand, if their keys agree."""
    join_keys = ["product_id", "brand"]
    unambiguous_key = F.when(
        F.min(PRODUCT.key) == F.max(PRODUCT.key), F.min(PRODUCT.key)
    )
    siblings = (
        name_matches.filter("plain != ''")
        .groupBy(*join_keys)
        .agg(unambiguous_key.alias("sibling_key"))
    )
    fallback_type = F.when(F.col("sibling_key").isNull(), "new").otherwise(
        "same_source_id"
    )
    return look_up(
        name_matches, Lookup(siblings, join_keys, "left"), spread_by="row_no"
    ).withColumns(
        {
            PRODUCT.key: F.coalesce(PRODUCT.key, "sibling_key"),
            "match_type": F.coalesce("match_type", fallback_type),
        }
    )


def match_products(valid_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Match each distinct feed product to a warehouse ``product_key``, recording the rule used in ``match_type``.

    In order of precedence: ``exact``; ``spelling`` (case, accents, spacing or category differ);
    ``extended_name`` (a version suffix such as "Mk2", in the same category); ``typo``; ``same_source_id``
    (its other names matched); otherwise ``new``. Any other suffix means a different product: "hose reel" does not
    match "hose". Brands must match unless one is missing. Each name key maps to at most one warehouse product, so
    the cost scales with the number of names rather than pairs.
    """
    matched = _fill_unmatched_by_source_id(_match_by_name(valid_rows, products))
    names = products.select(
        F.col("product_id").alias(PRODUCT.key), F.col("name").alias("matched_name")
    )
    with_names = look_up(
        matched, Lookup(names, [PRODUCT.key], "left"), spread_by="row_no"
    )
    return with_names.select(
        *PRODUCT.identity, PRODUCT.key, "matched_name", "match_type"
    )


def with_catalogue_spelling(
    sales: DataFrame, products: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Replace the product name, brand and category of matched sales with the warehouse's canonical values.

    Appending these sales then reuses the existing product rather than adding a variant. The original feed
    values are preserved in ``sent_product_name``, ``sent_brand`` and ``sent_category``.

    With ``drop_repeats``, ``sales`` must be a feed's valid rows and the result is deduplicated. Deduplication
    shares a shuffle with the product join, and the feed is re-read instead of materialized.
    """
    sales = sales.select("row_no", *FEED_FIELDS) if drop_repeats else materialize(sales)
    catalogue = PRODUCT.from_stored(products).select(
        PRODUCT.key, F.struct(*PRODUCT.attributes).alias("known")
    )
    matches = materialize(
        match_products(sales, products).select(*PRODUCT.identity, PRODUCT.key)
    )
    product_hash = collision_free_hash(matches, PRODUCT.identity)
    mapping = materialize(
        look_up(
            matches, Lookup(catalogue, [PRODUCT.key], "left"), spread_by=product_hash
        )
    )
    lookup = Lookup(
        mapping.withColumn(PRODUCT.code, product_hash), [PRODUCT.code], "left"
    )
    keyed_sales = sales.withColumn(PRODUCT.code, product_hash).drop(*PRODUCT.identity)
    if drop_repeats:
        joined = group_and_look_up(
            keyed_sales,
            keyed_sales.drop("row_no").columns,
            [F.min("row_no").alias("row_no")],
            lookup,
        )
    else:
        joined = look_up(keyed_sales, lookup, spread_by="row_no")
    canonical = F.coalesce("known", F.struct(*PRODUCT.attributes))
    originals = {f"sent_{name}": F.col(name) for name in PRODUCT.attributes}
    return joined.withColumns(
        originals | {name: canonical[name] for name in PRODUCT.attributes}
    ).select(*sales.columns, *originals)
