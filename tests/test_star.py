"""Related tables made from the wide movie table. All movies are made up."""

from collections import defaultdict

from marquee.operators import lookups, star
from marquee.plans import queries
from marquee.schema import STORED_COLUMN_NAMES
from tests.builders import catalog

MOVIES = [
    {"id": 1, "movie_title": "Old", "director_name": "Ann", "actor_1_name": "Ann", "actor_3_name": "", "genres": "Drama||Drama|", "plot_keywords": "Ann"},
    {"id": 2, "movie_title": "old", "genres": "", "plot_keywords": None}, {"id": 3}]


def test_links_hold_every_piece(spark):
    found = {(r.id, r.role, r.position): r for r in star.named_links(star.star_schema(catalog(spark, MOVIES))).collect()}
    assert {place: r.name for place, r in found.items()} == {
        (1, "director", 1): "Ann", (1, "actor_1", 1): "Ann", (1, "actor_3", 1): "", (1, "genre", 1): "Drama", (1, "genre", 2): "",
        (1, "genre", 3): "Drama", (1, "genre", 4): "", (1, "keyword", 1): "Ann", (2, "genre", 1): ""}
    assert found[1, "director", 1].entity_id == found[1, "actor_1", 1].entity_id
    ids = defaultdict(set)
    for (_, role, _), r in found.items():
        ids[role if role in ("genre", "keyword") else "person", r.name].add(r.entity_id)
    assert all(len(i) == 1 for i in ids.values())


def test_tables_give_the_wide_one_back(spark, small_dir):
    for movies in (catalog(spark, MOVIES), queries.catalog_scan(spark, small_dir)):
        again = star.wide_table(star.star_schema(movies)).select(*STORED_COLUMN_NAMES)
        assert again.exceptAll(movies).isEmpty() and movies.exceptAll(again).isEmpty()


def test_find_movies_by_title_and_director(spark):
    movies = catalog(spark, [*MOVIES, {"id": 4, "movie_title": "Cold%", "director_name": "JOANNE"}])

    def ids(*texts):
        return sorted(r.id for r in lookups.find_movies(movies, *texts).collect())

    assert ids("OLD", "ann") == [1, 4] and ids("old") == [1, 2, 4] and ids(None, "a_n") == [1, 4]
    assert ids() == [1, 2, 3, 4] and ids("x%y", "ann") == []
