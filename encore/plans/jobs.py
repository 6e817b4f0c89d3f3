"""One job per result: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder with one ``<name>.parquet`` per table (accounts,
zipcodes, concerts, upcoming_concerts, subscriptions, tickets, train_accounts,
test_accounts, submission_template, documents).  The jobs are lazy except for
the scalar fill values they need, which are computed on the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import (
    digits_or_zero as _digits_or_zero,
    flag_to_int as _flag_to_int,
    leading_year as _leading_year,
    normalize_line_breaks as _normalize_line_breaks,
    price_level_number,
    title_case as _title_case,
    zip_prefix as _zip_prefix,
)
from encore.operators import audience, cleaning, evaluation, features, links, performers, profile, purchases, quality, retention
from encore.plans.build import FeatureBuild
from encore.session import new_work_path
from encore.tables import Tables, table_path


# ---------------------------------------------------------------- scalar functions

def zip_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing zip cut at its first hyphen, per accounts row."""
    a = Tables(spark, tables_dir).accounts
    return a.select("account_id", "billing_zip_code", _zip_prefix(F.col("billing_zip_code")).alias("zip_prefix"))


def digits_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-digit billing zip as an integer, else 0, per accounts row."""
    a = Tables(spark, tables_dir).accounts
    return a.select("account_id", "billing_zip_code", _digits_or_zero(F.col("billing_zip_code")).alias("zip_number"))


def leading_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year of first donation: the integer before the first slash."""
    a = Tables(spark, tables_dir).accounts
    return a.select("account_id", "first_donated", _leading_year(F.col("first_donated")).alias("year"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-cased town name per distinct postal-code city."""
    z = Tables(spark, tables_dir).zipcodes
    cities = z.where(F.col("city").isNotNull()).select("city").distinct()
    return cities.select("city", _title_case(F.col("city")).alias("title"))


def flag_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decommissioned flag as 1, 0 or -1 per postal-code row."""
    z = Tables(spark, tables_dir).zipcodes
    return z.select("zipcode", _flag_to_int(F.col("decommisioned")).alias("decommissioned"))


def price_text_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric price level per distinct price text, before any fill."""
    t = Tables(spark, tables_dir).tickets
    texts = t.select("price_level").distinct()
    return texts.select("price_level", price_level_number(F.col("price_level")).alias("level"))


def normalize_line_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performer text with carriage returns replaced by ", ", per distinct text."""
    c = Tables(spark, tables_dir).concerts
    whos = c.where(F.col("who").isNotNull()).select("who").distinct()
    return whos.select("who", _normalize_line_breaks(F.col("who")).alias("normalized"))


# ---------------------------------------------------------------- names and roster

def extract_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-shaped phrases of each distinct past programme text, line breaks as stored."""
    return performers.programme_names(Tables(spark, tables_dir).concerts, normalize=False)


def concert_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performer names of each distinct past programme text, line breaks read as separators."""
    return performers.concert_performers(Tables(spark, tables_dir).concerts)


def distinct_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct performer names of next season's programme."""
    return performers.distinct_roster(Tables(spark, tables_dir).upcoming_concerts)


def concert_roster_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct performers each past programme text shares with next season's roster."""
    b = FeatureBuild(spark, tables_dir)
    return performers.concert_roster_overlap(b.tables.concerts, b.roster)


def names_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performer-name grammar run over every document text."""
    docs = Tables(spark, tables_dir).documents
    return performers.text_names(docs, "doc_id", "text", normalize=False)


def venue_season_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concert count and summed roster overlap per season and venue."""
    return FeatureBuild(spark, tables_dir).venue_taste.select("season", "location", "concerts", "taste_total")


# ---------------------------------------------------------------- cleaning

def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patron records with integer billing zip and first-donation year."""
    return FeatureBuild(spark, tables_dir).clean_accounts


def clean_zipcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes with title-cased towns and a 1/0/-1 decommissioned flag."""
    return FeatureBuild(spark, tables_dir).clean_zipcodes


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with numeric, mean-filled price levels."""
    return FeatureBuild(spark, tables_dir).clean_tickets


def recode_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoding town for each distinct venue name sold."""
    t = Tables(spark, tables_dir)
    venues = (t.subscriptions.select("location").unionByName(t.tickets.select("location"))
              .where(F.col("location").isNotNull()).distinct())
    return venues.select("location", cleaning.recode_location(F.col("location")).alias("recoded"))


def recode_package_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions with package and section collapsed into families."""
    subs = Tables(spark, tables_dir).subscriptions
    return cleaning.recode_package_section(subs).select("account_id", "season", "location", "package", "section")


def city_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coordinates per town name."""
    return FeatureBuild(spark, tables_dir).centroids


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated patron and postal-code keys, exact copies told from conflicting records."""
    t = Tables(spark, tables_dir)
    return (quality.duplicate_keys(t.accounts, "accounts", "account_id")
            .unionByName(quality.duplicate_keys(t.zipcodes, "zipcodes", "zipcode")))


# ---------------------------------------------------------------- purchases and taste

def join_ticket_concerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with the performers of their programme; unmatched tickets dropped."""
    t = Tables(spark, tables_dir)
    return purchases.join_ticket_concerts(t.tickets, t.concerts)


def join_subscription_concerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions expanded to every programme of their season and venue."""
    t = Tables(spark, tables_dir)
    return purchases.join_subscription_concerts(t.subscriptions, t.concerts)


def subscription_taste_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster overlap of all concerts covered, per account, season and venue."""
    return FeatureBuild(spark, tables_dir).key_taste.select(*purchases.TASTE_KEYS, "music_taste")


def subscription_taste_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription row with the taste total of its key."""
    return FeatureBuild(spark, tables_dir).subscription_rows


def ticket_taste_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket-programme matches scored by overlap, in purchase-row shape."""
    return FeatureBuild(spark, tables_dir).ticket_rows


def purchase_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored subscription rows and ticket matches in one purchase table."""
    return FeatureBuild(spark, tables_dir).purchase_taste


def _taste(spark: SparkSession, tables_dir: str, linear: bool) -> DataFrame:
    b = FeatureBuild(spark, tables_dir)
    terms = profile.taste_contributions(b.key_taste, b.ticket_rows, b.subscriptions, linear=linear)
    return profile.account_music_taste(terms)


def account_music_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patron's total affinity with next season's performers."""
    return _taste(spark, tables_dir, linear=False)


def account_music_taste_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The affinity total counted once per subscription row."""
    return _taste(spark, tables_dir, linear=True)


# ---------------------------------------------------------------- profile

def purchase_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase row geocoded by its venue town, gaps filled by the modes."""
    b = FeatureBuild(spark, tables_dir)
    return profile.purchase_coordinates(b.purchase_rows, b.venue_towns, b.fills)


def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-feature purchase profile per account."""
    return FeatureBuild(spark, tables_dir).profile


def purchase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows per patron."""
    t = Tables(spark, tables_dir)
    return profile.purchase_counts(t.subscriptions, t.tickets, t.concerts)


def purchase_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seats, price level and tier per patron, after whole-table mean fills."""
    b = FeatureBuild(spark, tables_dir)
    return profile.purchase_means(b.purchase_rows, b.fills)


def purchase_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual package, section, multiple flag and venue coordinates per patron."""
    b = FeatureBuild(spark, tables_dir)
    return profile.purchase_modes(b.purchase_rows, b.venue_towns, b.fills)


# ---------------------------------------------------------------- features

def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features 0-9 for every train account, with its label."""
    b = FeatureBuild(spark, tables_dir)
    return features.account_features(b.train_spine, b.clean_accounts, b.clean_zipcodes)


def test_account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features 0-9 for every test account."""
    b = FeatureBuild(spark, tables_dir)
    return features.account_features(b.test_spine, b.clean_accounts, b.clean_zipcodes)


def spine_profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features 10-19 for every train account, with its label."""
    b = FeatureBuild(spark, tables_dir)
    return features.profile_features(b.train_spine, b.profile)


def test_spine_profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features 10-19 for every test account."""
    b = FeatureBuild(spark, tables_dir)
    return features.profile_features(b.test_spine, b.profile).withColumnRenamed("account_id", "id")


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-rank codes of package, section and multiple flag, fitted on subscriptions."""
    subs = Tables(spark, tables_dir).subscriptions
    filled = subs.select(*[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in features.CATEGORY_COLUMNS])
    return features.fit_category_codes(filled)


def matrix_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row codes of the three text features, fitted on the train rows."""
    b = FeatureBuild(spark, tables_dir)
    test_rows = features.profile_features(b.test_spine, b.profile)
    coded = features.apply_category_codes(test_rows, b.category_codes, suffix="_code")
    return coded.select(F.col("account_id").alias("id"),
                        *[f"{c}_code" for c in features.CATEGORY_COLUMNS])


def feature_matrix_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded 20-feature matrix with the label, per train account row."""
    return FeatureBuild(spark, tables_dir).train_matrix


def feature_matrix_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded 20-feature matrix per test account row, codes fitted on train."""
    return FeatureBuild(spark, tables_dir).test_matrix


# ---------------------------------------------------------------- evaluation

def submission_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template ids that are among the test accounts."""
    t = Tables(spark, tables_dir)
    return t.submission_template.select("id").join(t.test_accounts.select("id"), "id", "left_semi")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stratified, unshuffled folds of the train accounts."""
    train = Tables(spark, tables_dir).train_accounts.select("account_id", "label")
    return evaluation.stratified_folds(train, k=5)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the largest lifetime donation against the renewal label."""
    scores = FeatureBuild(spark, tables_dir).donation_scores()
    return evaluation.roc_auc(scores, "score", "label")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned (at most 1,000 bins) AUC of the largest lifetime donation."""
    scores = FeatureBuild(spark, tables_dir).donation_scores()
    return evaluation.roc_auc_binned(scores, "score", "label", bins=1000)


def feature_auc_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each of the 20 matrix features alone against the renewal label.

    A learner-free screen of the train matrix: a feature near 0.5 carries no
    ranking signal on its own, one far from 0.5 (either side) does.  Category
    codes are ranked by their code, as the learner sees them.
    """
    matrix = FeatureBuild(spark, tables_dir).train_matrix
    return evaluation.feature_screen(matrix, features.FEATURES, "label")


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold exact AUC of the donation score and their unweighted mean."""
    b = FeatureBuild(spark, tables_dir)
    folds = evaluation.stratified_folds(b.train_spine, k=5).select("account_id", "fold")
    scored = b.donation_scores().join(folds, "account_id")
    per_fold = evaluation.roc_auc(scored, "score", "label", groups=["fold"])
    # The window covers one row per fold.
    return per_fold.select(F.col("fold").cast("int"), (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc",
                           F.avg("auc").over(Window.partitionBy(F.lit(0))).alias("mean_auc"))


# ---------------------------------------------------------------- audiences and checks before a run

def upcoming_concert_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patrons who have heard performers of each upcoming concert, and how often."""
    t = Tables(spark, tables_dir)
    return audience.upcoming_concert_audience(t.tickets, t.subscriptions, t.concerts, t.upcoming_concerts)


def shared_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of performers with patrons in common, to plan programmes and reach new listeners."""
    t = Tables(spark, tables_dir)
    return audience.shared_audiences(t.tickets, t.subscriptions, t.concerts)


def subscriber_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's new subscribers followed through all later seasons."""
    return retention.subscriber_retention(Tables(spark, tables_dir).subscriptions)


def link_coverage(spark: SparkSession, tables_dir: str, lost_dir: str | None = None) -> DataFrame:
    """Rows that each join would lose or multiply, one row per link.

    The lost rows are written unchanged as ``<link>.parquet`` below ``lost_dir``, by default a
    new folder below the shared work folder.
    """
    t = Tables(spark, tables_dir)
    lost_dir = lost_dir or new_work_path(spark, "unmatched-rows")

    def written(df: DataFrame, label: str) -> DataFrame:
        path = new_work_path(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    counts = []
    for link in links.table_links():
        source = getattr(t, link.source)
        partners = written(links.key_partners(source, getattr(t, link.target), link), "key-partners")
        # Written by themselves, few lost keys are known to be few, and the source is not moved to meet them.
        lost_keys = written(partners.where("_partners = 0"), "lost-keys")
        links.unmatched_rows(source, lost_keys, link).write.parquet(table_path(lost_dir, link.name))
        counts.append(links.link_counts(partners, link))
    return reduce(DataFrame.unionByName, counts)


def train_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each of the 20 features differs between train and test accounts."""
    b = FeatureBuild(spark, tables_dir)
    numbers = [c for c in features.FEATURES if c not in features.CATEGORY_COLUMNS]
    return evaluation.distribution_gaps(b.train_features, b.test_features, numbers, features.CATEGORY_COLUMNS)


def house_account_exclusion(spark: SparkSession, tables_dir: str, apart_dir: str | None = None, share: float = 0.05) -> DataFrame:
    """The train matrix without the purchases of accounts that hold more than ``share`` of all tickets.

    Their ``tickets`` and ``subscriptions`` rows are written unchanged below ``apart_dir``,
    by default a new folder below the shared work folder.
    """
    t = Tables(spark, tables_dir)
    apart_dir = apart_dir or new_work_path(spark, "house-purchases")
    is_house = F.col("account_id").isin(purchases.house_accounts(t.tickets, share))
    for name in ("tickets", "subscriptions"):
        getattr(t, name).where(is_house).write.parquet(table_path(apart_dir, name))
    rest = t.replaced(tickets=t.tickets.where(~is_house), subscriptions=t.subscriptions.where(~is_house))
    return FeatureBuild(spark, tables_dir, tables=rest).train_matrix
