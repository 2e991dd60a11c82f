"""Whole jobs leave their results and their unusable messages in tables; a second run replaces them."""

import collections

from shopstream.plans import cart_jobs, catalog_jobs, history_jobs, monitoring_jobs, recommender, word_jobs
from shopstream.plans.outputs import table_name
from tests.compare import norm

JOBS = {
    "recommendations": recommender.recommend_brand_categories,
    "purchase_history": history_jobs.update_purchase_history,
    "recommendations_members": recommender.recommend_brand_categories_members,
    "recommendations_live_history": recommender.recommend_with_live_history,
    "cart_recommendations": cart_jobs.recent_cart_recommendations,
    "recent_cart_items": cart_jobs.recent_cart_items,
    "cart_events": cart_jobs.republish_cart_events,
    "sliding_word_counts": word_jobs.sliding_word_counts,
    "catalog": catalog_jobs.build_catalog,
    "message_rejects": monitoring_jobs.message_rejects,
}


def bag(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_results_are_stored_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    results = {}
    for name, job in JOBS.items():
        results[name] = bag(job(spark, folder))
        job(spark, folder)
    for name, first in results.items():  # no job took another's table
        assert bag(spark.table(table_name(spark, name, folder))) == first, name
    rejects = spark.table(table_name(spark, "message_rejects", folder))
    for topic in ("candidate", "order", "cart"):
        own = spark.table(table_name(spark, f"{topic}_rejects", folder))
        assert bag(own) == bag(rejects.where(rejects["topic"] == f"{topic}s"))
