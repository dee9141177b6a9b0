"""The wide movie table split into related tables for reporting, and joined again.

`movies` keeps one row per stored row with its plain columns. People, genres and
keywords are numbered once each, and `links` says which movie holds which, in
which role and place. No text is changed, so the tables give the wide one back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.positions import with_position
from marquee.schema import STORED_COLUMN_NAMES
from marquee.sources.storage import checkpointed

#: Role of a link: the column it comes from and the table that numbers its names.
ROLES = {
    "director": ("director_name", "people"), "actor_1": ("actor_1_name", "people"), "actor_2": ("actor_2_name", "people"),
    "actor_3": ("actor_3_name", "people"), "genre": ("genres", "genres"), "keyword": ("plot_keywords", "keywords")}
NAME_TABLES = ("people", "genres", "keywords")


def names_held(movies: DataFrame) -> DataFrame:
    """`id, role, position, name` and the table of the name, one row per name a movie holds.

    Lists are cut at each pipe, with empty and repeated pieces kept. NULL gives no row.
    """
    lists = [
        F.struct(F.lit(role).alias("role"), F.lit(table).alias("kind"), (F.array(column) if table == "people" else F.split(column, "[|]", -1)).alias("names"))
        for role, (column, table) in ROLES.items()]
    held = movies.select("id", *{column for column, _ in ROLES.values()}).select("id", F.explode(F.array(*lists)).alias("list"))
    return held.select("id", "list.role", "list.kind", F.posexplode("list.names").alias("place", "name")).where("name IS NOT NULL").select(
        "id", "role", (F.col("place") + 1).alias("position"), "name", "kind")


def star_schema(movies: DataFrame) -> dict[str, DataFrame]:
    """The tables `movies`, `people`, `genres`, `keywords` (`entity_id, name`) and `links`."""
    held = names_held(movies)
    numbered = checkpointed(movies.sparkSession, with_position(held.select("kind", "name").distinct(), ["kind", "name"], "entity_id"))
    split = {column for column, _ in ROLES.values()}
    return {
        "movies": movies.select(*[c for c in STORED_COLUMN_NAMES if c not in split]),
        **{table: numbered.where(F.col("kind") == table).select("entity_id", "name") for table in NAME_TABLES},
        "links": held.join(numbered, ["kind", "name"]).select("id", "role", "position", "entity_id")}


def named_links(tables: dict[str, DataFrame]) -> DataFrame:
    """`id, role, position, name, entity_id`: the links with their names."""
    names = tables[NAME_TABLES[0]]
    for table in NAME_TABLES[1:]:
        names = names.unionByName(tables[table])
    return tables["links"].join(names, "entity_id").select("id", "role", "position", "name", "entity_id")


def wide_table(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored movie table again, every row and value (ids must not repeat)."""
    pieces = {role: F.collect_list(F.when(F.col("role") == role, F.struct("position", "name"))) for role in ROLES}
    texts = named_links(tables).groupBy("id").agg(*[p.alias(role) for role, p in pieces.items()]).select("id", *[
        F.when(F.size(role) > 0, F.array_join(F.transform(F.array_sort(role), lambda p: p["name"]), "|")).alias(column)
        for role, (column, _) in ROLES.items()])
    return tables["movies"].join(texts, "id", "left").select(*STORED_COLUMN_NAMES)
