import time

from skewer.operators import clustering, graph
from skewer.operators.components import connected_components
from skewer.sources.json_records import parse_records, record_lines
from skewer.sources.sinks import write_keyed_lines
from skewer.schemas import AIRFIELD
from tests.oracle import assert_same_rows, rows_of_spark

LINKS = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (5, 1)]


def test_pagerank_resumes_from_fitting_rounds_only(spark, tmp_out):
    edges = spark.createDataFrame(LINKS, "src long, dst long")
    fresh = lambda n, d=None: rows_of_spark(graph.pagerank(edges, n, d))
    saved = lambda n, d=None: rows_of_spark(graph.pagerank(edges, n, d, tmp_out, save_every=5))
    assert_same_rows(saved(20), fresh(20))
    assert_same_rows(saved(13), fresh(13))
    assert_same_rows(saved(13, 0.85), fresh(13, 0.85))


def test_kmeans_with_many_centroids_and_fewer_rounds_on_resume(spark, tmp_out):
    points = spark.range(12_000).selectExpr("id % 997 as x", "id * 31 % 1009 as y")
    seeds = [clustering.Centroid(i, float(i), float(i * 7 % 1000)) for i in range(1000)]
    start = time.time()
    assert clustering.assign(points, seeds).count() == 12_000
    clustering.step(clustering.weighted_points(points), seeds).collect()
    assert time.time() - start < 30
    few = seeds[:5]
    assert clustering.kmeans(points, few, 4, tmp_out).iterations == 4
    assert clustering.kmeans(points, few, 2, tmp_out).iterations == 2


def test_components_of_chains_stars_and_lone_nodes(spark):
    chain = [(i, i + 1) for i in range(100, 200)]
    links = [*chain, (7, 3), (9, 7), (50, 50), (None, 4), (201, 202), (202, 201)]
    got = dict(rows_of_spark(connected_components(spark.createDataFrame(links, "src long, dst long"))))
    assert got == {**{i: 100 for i in range(100, 201)}, 3: 3, 7: 3, 9: 3, 50: 50, 201: 201, 202: 201}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_json_values_of_other_types_and_long_values(spark):
    long = "x" * 100_000
    texts = ['{"id": 1, "elevation": 12.5}', '{"id": "7"}', "{'id': 5}", '{"id": 2, "name": "%s"}' % long,
             '{"id": 2.50, "name": "a \\"b\\": 3, c", "flags": null, "kind": ""}', '{"id" 3}']
    records = spark.createDataFrame([("f", i, i, t) for i, t in enumerate(texts)],
                                    "file_name string, line_no long, idx int, text string")
    good, bad = parse_records(records, AIRFIELD)
    got = {r.line_no: r for r in good.collect()}
    assert sorted(got) == [0, 1, 3, 4] and sorted(r.line_no for r in bad.collect()) == [2, 5]
    assert (got[0].id, got[0].elevation, got[1].id, got[3].name) == (1, None, 7, long)
    lines = {r.line_no: r.value for r in record_lines(records, AIRFIELD).collect()}
    assert lines[0] == "id:1,elevation:12.5" and lines[3] == f"id:2,name:{long}"
    assert lines[4] == 'id:2.50,name:a "b": 3, c,flags:,kind:'


def test_keyed_lines_have_plain_decimals(spark, tmp_out):
    df = spark.createDataFrame([(1, 37512345.678, 2), (2, 12.0, None)], "k long, total double, n long")
    write_keyed_lines(df, tmp_out + "/out", "k")
    assert sorted(r.value for r in spark.read.text(tmp_out + "/out").collect()) == [
        "1\t37512345.678,2", "2\t12.0,"]
