"""Store rules: exclusions, the pharmacy move to virtual stores and its inverse.

Store ids in feeds are full ids (base * 10 + check digit).  Virtual pharmacy
stores are full ids 6000-6999 (base + 600 of stores 1-100), partner
pharmacies 4000-4999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG, Config
from shelfline.functions.codes import _col, full_id, idiv


def store_exclusion(
    df: DataFrame, store_col: str = "filial", excluded: tuple[int, ...] | None = None,
    no_virtual: bool = True, no_partner: bool = True, cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Drop rows at excluded stores (by base), virtual stores and partner pharmacies.

    `store_col` holds a full id.  The excluded list is a small literal set, so
    the test stays a filter inside the scan's codegen stage, with no join.
    """
    excluded = cfg.excluded_stores if excluded is None else excluded
    s = F.col(store_col)
    keep = F.lit(True)
    if no_virtual:
        keep = keep & ~s.between(cfg.virtual_low, cfg.virtual_high)
    if no_partner:
        keep = keep & ~s.between(cfg.partner_low, cfg.partner_high)
    if excluded:
        keep = keep & ~idiv(s, 10).isin(list(excluded))
    return df.filter(keep)


def excluded_by_group(df: DataFrame, store_groups: DataFrame, store_col: str = "filial",
                      group: int = 900) -> DataFrame:
    """Drop stores listed in a store group with a non-null description.

    `store_groups` has (`gsku_grupo`, `gsku_filial` base, `gsku_descricao`); it
    is a short configuration list, so it is broadcast into an anti-join.
    """
    listed = (
        store_groups.filter((F.col("gsku_grupo") == group) & F.col("gsku_descricao").isNotNull())
        .select(F.col("gsku_filial").cast("long").alias("_excl_base"))
        .distinct()
    )
    return df.join(F.broadcast(listed), idiv(F.col(store_col), 10) == F.col("_excl_base"),
                   "left_anti")


def virtual_location(
    store_full, dep, guard: str, nature: Column | None = None, cfg: Config = DEFAULT_CONFIG,
) -> Column:
    """Location a position is published at after the pharmacy move.

    Pharmacy-department items at base stores 1-100 move to full(base + 600).
    Guard `v84` keeps base 84 in place; guard `vlv` moves only stores whose
    nature is known and not 'LV' (pass the store's `natureza` as `nature`).
    """
    s = _col(store_full)
    base = idiv(s, 10)
    moves = (_col(dep) == cfg.pharmacy_department) & base.between(
        cfg.pharmacy_store_low, cfg.pharmacy_store_high
    )
    if guard == "v84":
        moves = moves & (base != cfg.v84_exempt_base)
    elif guard == "vlv":
        if nature is None:
            raise ValueError("guard vlv needs the store nature column")
        moves = moves & F.coalesce(nature != cfg.vlv_exempt_nature, F.lit(False))
    elif guard == "both":
        moves = moves & (base != cfg.v84_exempt_base) & F.coalesce(
            nature != cfg.vlv_exempt_nature, F.lit(False)
        )
    else:
        raise ValueError(f"unknown guard {guard!r}")
    moves = F.coalesce(moves, F.lit(False))
    return F.when(moves, full_id(base + cfg.virtual_offset)).otherwise(s).cast("long")


def physical_store(location, upper: int, cfg: Config = DEFAULT_CONFIG) -> Column:
    """Base code of the physical store behind a full location id.

    Ids between the virtual low bound and `upper` map back to base - 600;
    every other id to its plain base.
    """
    n = _col(location)
    base = idiv(n, 10)
    return F.when(n.between(cfg.virtual_low, upper), base - cfg.virtual_offset).otherwise(base)


def store_natures(parties: DataFrame) -> DataFrame:
    """(store base, natureza) of every party; parties has a fixed, small size."""
    return parties.select(F.col("codigo").alias("_nat_base"), F.col("natureza").alias("_natureza"))


def with_store_nature(df: DataFrame, parties: DataFrame, store_col: str = "filial") -> DataFrame:
    """Attach the store's `natureza` (null when unknown) by a broadcast join.

    The party table is bounded (stores, warehouses and suppliers of one
    retailer), so broadcasting it avoids shuffling the large side.
    """
    nat = store_natures(parties)
    return df.join(
        F.broadcast(nat), idiv(F.col(store_col), 10) == F.col("_nat_base"), "left"
    ).drop("_nat_base")


def known_locations(parties: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Base codes of parties that are stores or warehouses."""
    return parties.filter(F.col("tipofilial").isin(list(cfg.location_types))).select(
        F.col("codigo").alias("_loc_base")
    )


def at_known_location(df: DataFrame, parties: DataFrame, store_col: str = "filial",
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose store base is a known store or warehouse (broadcast semi-join)."""
    locs = known_locations(parties, cfg)
    return df.join(F.broadcast(locs), idiv(F.col(store_col), 10) == F.col("_loc_base"),
                   "left_semi")
