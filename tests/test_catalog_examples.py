"""The catalog build on a small worked example."""

from shopstream.operators.catalog import build_catalog, product_categories


def test_catalog_rows(spark):
    goods = [("p1", "g1", "b1"), ("p1", "g1", "b1"), ("p2", "g2", None), ("p3", "gone", "b1"), ("-", "g1", "b1"), ("p4", "g1", "b1"), ("p5", "g1", "b5")]
    groups = [("g1", "d1"), ("g2", "d1"), ("g2", "d2")]
    entries = [("e1", "p1"), ("e2", "p2"), ("e3", "p3"), ("e4", "-"), ("e5", "p4"), ("e6", "p5"), ("e7", "p5")]
    categories = [
        ("e1", "10", "ten"), ("e1", "9", "nine"),  # as text, "9" is larger
        ("e2", "7", "seven"), ("e2", "8", None),  # an unnamed category doesn't count
        ("e3", "1", "one"), ("e4", "1", "one"),
        ("e5", "5", None),  # no named category: the product drops out
        ("e6", "100", ""), ("e7", "20", "twenty"),  # an empty name counts
    ]
    catalog = build_catalog(
        spark.createDataFrame(goods, "gds_cd string, l4_gds_group_cd string, brand_cd string"),
        spark.createDataFrame(groups, "l4_gds_group_cd string, l1_gds_group_cd string"),
        spark.createDataFrame(entries, "catentry_id string, gds_id string"),
        spark.createDataFrame(categories, "catentry_id string, catgroup3_id string, catgroup3_name string"),
    )
    assert sorted(map(str, map(tuple, catalog.collect()))) == sorted(map(str, [
        ("p1", "g1", "d1", "b1", "9"), ("p1", "g1", "d1", "b1", "9"),
        ("p2", "g2", "d1", None, "7"), ("p2", "g2", "d2", None, "7"),
        ("p5", "g1", "d1", "b5", "100"), ("p5", "g1", "d1", "b5", "20"),
    ]))
    assert {tuple(r) for r in product_categories(catalog).select("gds_cd", "catgroup3_id").collect()} == {("p1", "9"), ("p2", "7"), ("p5", "20")}
