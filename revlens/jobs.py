"""Entry points: one job per question, each taking (spark, folder).

``folder`` holds the stored tables as ``<name>.parquet``. Each job loads the
tables it needs lazily and returns a DataFrame; jobs that must write
(landing, ingest, merges, streams) keep their output under the shared work
area named by ``spark.checkpoint.dir`` and return a DataFrame over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import analytics, baskets, basics, bursts, changes, competitors, models, publish, quality, recommend, reports, search, trends, wording
from revlens.operators import dedupe, graph, similarity, sketches
from revlens.session import run_dir, work_dir
from revlens.sources import catalog, exports, infer, ingest, jsonl
from revlens.tables import DATASETS, load, require, stored


# ------------------------------------------------------------------ reports
def most_useful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most useful reviews of businesses above 3 stars: city, name, useful."""
    t = load(spark, folder)
    return reports.most_useful_reviews(t.business, t.review)


def most_useful_reviews_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """As most_useful_reviews, counting businesses with at least 3 stars."""
    t = load(spark, folder)
    return reports.most_useful_reviews_inclusive(t.business, t.review)


def top_users_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and tipping user, the user's review counter summed once per tip; top 20."""
    t = load(spark, folder)
    return reports.top_users_by_city(t.business, t.tip, t.users)


def top_reviewers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and user, reviews actually written there; top 20."""
    t = load(spark, folder)
    return reports.top_reviewers_by_city(t.business, t.review)


def businesses_with_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with photos, best rated first, one row per photo; top 20."""
    t = load(spark, folder)
    return reports.businesses_with_photos(t.business, t.photos)


def businesses_with_photos_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each business with at least one photo once, best rated first; top 20."""
    t = load(spark, folder)
    return reports.businesses_with_photos_once(t.business, t.photos)


def top_early_tippers(spark: SparkSession, folder: str) -> DataFrame:
    """Users who signed up before 2017 by tips written; top 20."""
    t = load(spark, folder)
    return reports.top_early_tippers(t.users, t.tip)


def most_reviewed_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities by the sum of their businesses' review counters; top 20."""
    t = load(spark, folder)
    return reports.most_reviewed_cities(t.business)


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All five reports over datasets loaded once: report, position, row_json."""
    datasets = require(load(spark, folder), reports.needed_datasets(reports.REPORTS))
    return reports.report_suite(datasets)


# ------------------------------------------------------------ building blocks
def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """city, name, business_id, stars of every business row."""
    return basics.project_columns(load(spark, folder).business)


def filter_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows rated strictly above 3 stars."""
    return basics.filter_stars(load(spark, folder).business)


def filter_joined_before(spark: SparkSession, folder: str) -> DataFrame:
    """user_id of users rows that signed up before 2017."""
    return basics.filter_joined_before(load(spark, folder).users)


def drop_join_key(spark: SparkSession, folder: str) -> DataFrame:
    """Tips joined to users on user_id, the key kept once."""
    t = load(spark, folder)
    return basics.drop_join_key(t.tip, t.users)


def alias_column(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the total of the users' review counters."""
    return basics.alias_column(load(spark, folder).users)


def join_business_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every (business above 3 stars, review) pair."""
    t = load(spark, folder)
    return basics.join_business_review(t.business, t.review)


def join_business_tip(spark: SparkSession, folder: str) -> DataFrame:
    """Every tip with the city of its business."""
    t = load(spark, folder)
    return basics.join_business_tip(t.business, t.tip)


def join_business_tip_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every business-tip-user triple: city, user_id, review_count."""
    t = load(spark, folder)
    return basics.join_business_tip_user(t.business, t.tip, t.users)


def join_business_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Every (business, photo) pair."""
    t = load(spark, folder)
    return basics.join_business_photos(t.business, t.photos)


def join_user_tip(spark: SparkSession, folder: str) -> DataFrame:
    """Tips of users who signed up before 2017."""
    t = load(spark, folder)
    return basics.join_user_tip(t.users, t.tip)


def sum_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Review counters summed per city, all cities."""
    return basics.sum_by_city(load(spark, folder).business)


def sum_by_city_user(spark: SparkSession, folder: str) -> DataFrame:
    """Users' review counters summed over business-tip-user triples per city and user."""
    t = load(spark, folder)
    return basics.sum_by_city_user(t.business, t.tip, t.users)


def count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Tips per user among users who signed up before 2017."""
    t = load(spark, folder)
    return basics.count_by_user(t.users, t.tip)


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 businesses with the largest review counters, with positions."""
    return basics.sort_desc(load(spark, folder).business)


def sort_asc(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 users with the oldest sign-up text, with positions."""
    return basics.sort_asc(load(spark, folder).users)


def top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most useful review rows, with positions."""
    return basics.most_useful_review_rows(load(spark, folder).review)


def year_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sign-up text with the year it reads as."""
    return basics.year_of_date(load(spark, folder).users)


# ------------------------------------------------------------------ quality
def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every review."""
    return quality.dedupe_reviews(load(spark, folder).review)


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Null and dangling references per reference between the datasets."""
    return quality.referential_integrity(load(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers present in more than one row, with copies and distinct rows."""
    return quality.duplicate_keys(load(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and blank counts per column of every table."""
    return quality.null_profile(load(spark, folder))


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts that break their column's layout, with their row counts."""
    return quality.invalid_dates(load(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation rule with its failing rows (written to a quarantine) and verdict."""
    return quality.data_quality_report(load(spark, folder))


# ---------------------------------------------------------------- analytics
def stored_vs_actual_review_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's stored review counter against the reviews present."""
    t = load(spark, folder)
    return analytics.stored_vs_actual_review_count(t.business, t.review)


def review_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Cities by distinct reviews written for their businesses; top 20."""
    t = load(spark, folder)
    return analytics.review_counts_by_city(t.business, t.review)


def city_normalized_review_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Review counters per cleaned city name and state."""
    return analytics.city_normalized_review_totals(load(spark, folder).business)


def top_reviewers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Within each city, the 5 users with the most reviews there."""
    t = load(spark, folder)
    return analytics.top_reviewers_per_city(t.business, t.review)


def nearest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Each open business's five nearest open businesses that share a category."""
    work_dir(spark)
    return competitors.nearest_competitors(load(spark, folder).business)


def praise_and_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The words that set each category's good reviews apart from its bad ones."""
    t = load(spark, folder)
    return wording.praise_and_complaints(t.business, t.review_texts)


def business_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per business: reviews, mean stars, tips, photos, last review date."""
    t = load(spark, folder)
    return analytics.business_scorecard(t.business, t.review, t.tip, t.photos)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One activity row per user: reviews, tips, first and last review date."""
    t = load(spark, folder)
    return analytics.user_activity_summary(t.users, t.review, t.tip)


def monthly_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean stars and summed usefulness per calendar month."""
    return analytics.monthly_review_volume(load(spark, folder).review)


def category_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Categories by number of businesses, with their mean stars."""
    return analytics.category_rankings(load(spark, folder).business)


def photo_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photos per known business and label."""
    t = load(spark, folder)
    return analytics.photo_label_counts(t.business, t.photos)


def tips_by_signup_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Users, tippers and tips per sign-up year."""
    t = load(spark, folder)
    return analytics.tips_by_signup_cohort(t.users, t.tip)


def top_businesses_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the 10 best-rated open businesses with at least 20 reviews."""
    return analytics.top_businesses_by_state(load(spark, folder).business)


def rolling_business_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per business and review day, reviews and mean stars over the trailing 90 days."""
    return analytics.rolling_business_rating(load(spark, folder).review)


# ------------------------------------------------------------------- ingest
def dataset_name(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each archive member is a dataset file, and which dataset."""
    return catalog.dataset_names(load(spark, folder).raw_lines)


def missing_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Required datasets each archive lacks."""
    return catalog.missing_datasets(load(spark, folder).raw_lines.select("archive", "member"))


def json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines parsed with the declared schema, corrupt ones flagged."""
    return jsonl.json_scan(load(spark, folder).raw_lines)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line that cannot be loaded, with where it came from and why."""
    return jsonl.quarantine_bad_lines(load(spark, folder).raw_lines)


def infer_typed_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Load every dataset of the landed archives with all its fields as a typed
    table, set bad lines aside, and list the fields with the types found."""
    lines = load(spark, folder).raw_lines
    kinds = stored(infer.field_kinds(jsonl.with_dataset(lines).where("dataset is not null")), "field-kinds")
    infer.load_typed(lines, kinds=kinds)
    return infer.inferred_fields(kinds)


def ingest_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed lines into a new version of typed tables under the
    work area and return the per-dataset counts."""
    _, counts = ingest.ingest_typed_tables(load(spark, folder).raw_lines, run_dir(spark, "ingest"))
    return counts


# ------------------------------------------------------------------ changes
def upsert_business_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a stored business table in the work area."""
    t = load(spark, folder)
    return changes.apply_updates(spark, run_dir(spark, "business"), t.business, t.business_updates)


def business_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of business records from the change feed."""
    return changes.business_history(load(spark, folder).business_updates)


# ------------------------------------------------------------- approximate
def approx_distinct_reviewers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per city."""
    t = load(spark, folder)
    return sketches.approx_distinct_reviewers_by_city(t.business, t.review)


def approx_heavy_hitter_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses with at least 1% of all reviews, from one pass."""
    return sketches.approx_heavy_hitters(load(spark, folder).review, "business_id")


def approx_useful_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile usefulness per state."""
    t = load(spark, folder)
    return sketches.approx_useful_quantiles(t.business, t.review)


# ------------------------------------------------------------------- graph
def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's circle of friends (connected component) and its size."""
    vertices, edges = graph.friendship_edges(load(spark, folder).users)
    return graph.connected_components(vertices, edges).select(
        F.col("id").alias("user_id"), "component", "size"
    )


def friend_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every user in the friendship graph."""
    vertices, edges = graph.friendship_edges(load(spark, folder).users)
    return graph.pagerank(vertices, edges).select(F.col("id").alias("user_id"), "rank")


# ---------------------------------------------------------- near duplicates
def review_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current review versions whose texts are near copies."""
    current = dedupe.current_reviews(load(spark, folder).review)
    return similarity.near_duplicate_pairs(current, "review_id", "text")


# ------------------------------------------------------------------ models
def reviews_with_business_then(spark: SparkSession, folder: str) -> DataFrame:
    """Each review with its business's record of the time it was written."""
    t = load(spark, folder)
    work_dir(spark)
    return changes.reviews_with_business_then(t.business, t.business_updates, t.review)


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more reviews of one business, each within a day of the last."""
    work_dir(spark)
    return bursts.review_bursts(load(spark, folder).review)


def review_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews by place, category and year with all subtotals."""
    t = load(spark, folder)
    work_dir(spark)
    return trends.review_totals_by_level(t.business, t.review)


def category_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of categories that at least one business in a thousand combines."""
    return baskets.category_combinations(load(spark, folder).business)


SEARCHED_PHRASES = ("crème brûlée", "Ramen tabal", "jalapeño")


def search_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 reviews that best match each of a few phrases, from an index
    built over all current reviews."""
    index = run_dir(spark, "review-index")
    search.build_index(dedupe.current_reviews(load(spark, folder).review), index)
    return search.search(spark, index, SEARCHED_PHRASES)


def member_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten businesses for each member, learned from ratings written before
    2020; later ones are left to measure by."""
    ratings = load(spark, folder).review_texts
    return recommend.recommend(ratings.where("date is null or date < '2020'"))


def review_stars_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the stars-from-text model and score every current review."""
    _, scored = models.review_stars_model(load(spark, folder).review)
    return scored


def useful_review_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the will-be-voted-useful model and score every current review."""
    t = load(spark, folder)
    _, scored = models.useful_review_model(t.review, t.users)
    return scored


def category_review_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: businesses, their current reviews and mean review stars."""
    t = load(spark, folder)
    return analytics.category_review_totals(t.business, t.review)


# ------------------------------------------------------------------- trends
def city_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean stars per city and month, with the change from the month before."""
    t = load(spark, folder)
    return trends.city_monthly_trend(t.business, t.review)


def elite_member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What each elite member wrote in an elite year, against their other years."""
    t = load(spark, folder)
    return trends.elite_member_activity(t.users, t.review, t.tip)


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers of each starting year who still write in later years."""
    return trends.reviewer_retention(load(spark, folder).review)


# --------------------------------------------------------- nightly builds
def publish_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish clean copies of the five datasets and count what was set aside."""
    return publish.publish_clean_tables(require(load(spark, folder), DATASETS), run_dir(spark, "published"))


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed or changed from each export archive to the next."""
    return exports.export_changes(load(spark, folder).raw_lines, run_dir(spark, "export-changes"))
