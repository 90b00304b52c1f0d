"""Learned models over jobs: pay prediction, job-end risk, title families, look-alikes.

All models are Spark ML pipelines trained on DataFrames: feature encoding, fitting and
scoring run on the executors; only model coefficients reach the driver.

People are split into training and held-out test sets by a rule on their id (the sum
of its UTF-8 bytes modulo 5 is 0 for test), computed JVM-side, so the split is stable
across runs and data orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import flatten_job_history
from jobtrail.operators.quality import fold_title
from jobtrail.workspace import cut_lineage, stored


def id_byte_sum(id_col: Column) -> Column:
    """Sum of the UTF-8 bytes of an id, from its hex encoding."""
    pairs = F.regexp_extract_all(F.hex(F.encode(id_col, "UTF-8")), F.lit("(..)"), 1)
    return F.aggregate(
        pairs, F.lit(0).cast("long"), lambda acc, h: acc + F.conv(h, 16, 10).cast("long")
    )


def is_test_person(id_col: Column) -> Column:
    """Held-out people: the byte sum of the id is a multiple of 5."""
    return F.pmod(id_byte_sum(id_col), F.lit(5)) == 0


# Width of the hashed feature space of the models: fixed, so neither the model nor
# anything on the driver grows with the number of distinct titles or towns.
HASHED_FEATURES = 1 << 18


#: Choices for how strongly the job end model holds its weights down.
PENALTIES = (0.001, 0.005)


def category(col: str | Column) -> Column:
    """A category as a non-empty label: missing values form their own category."""
    value = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("v:"), value.cast("string")), F.lit("missing"))


def _hashed(inputs: list[str], categorical: list[str]) -> FeatureHasher:
    """Hash categorical label columns (one feature per value) and numeric columns (one
    feature per column, carrying its value) into a fixed-width sparse vector."""
    return FeatureHasher(
        inputCols=inputs, categoricalCols=categorical, outputCol="features", numFeatures=HASHED_FEATURES
    )


def salary_jobs(profiles: DataFrame) -> DataFrame:
    """Jobs usable for pay modelling: salary 1..1,000,000 and a start date."""
    jobs = flatten_job_history(profiles).select(
        "id",
        "title",
        "location",
        F.year(strict_date("fromDate")).cast("int").alias("start_year"),
        "salary",
    )
    return jobs.where(
        F.col("start_year").isNotNull() & F.col("salary").between(1, 1_000_000)
    )


def salary_model(profiles: DataFrame, reg: float = 0.1) -> DataFrame:
    """Predict a job's salary from title, location and start year (hashed categories,
    ridge linear regression) trained on the training people; score every usable job of
    the held-out people: ``id, title, location, start_year, salary, predicted``."""
    usable = salary_jobs(profiles).withColumn("_test", is_test_person(F.col("id")))
    usable = usable.withColumns(
        {
            "title_cat": category("title"),
            "location_cat": category("location"),
            "start_year_cat": category("start_year"),
        }
    )
    cats = ["title_cat", "location_cat", "start_year_cat"]
    stages = [
        _hashed(cats, cats),
        LinearRegression(
            featuresCol="features", labelCol="salary", predictionCol="predicted",
            regParam=reg, elasticNetParam=0.0, solver="l-bfgs",
        ),
    ]
    model = Pipeline(stages=stages).fit(usable.where(~F.col("_test")))
    scored = model.transform(usable.where(F.col("_test")))
    return scored.select("id", "title", "location", "start_year", "salary", "predicted")


def job_end_model(profiles: DataFrame, horizon_days: int = 730) -> DataFrame:
    """Learn the chance that a job ends within ``horizon_days`` of its start from title,
    location, pay and start date (logistic regression), and score the held-out people's
    jobs: ``id, title, location, salary, start, ended, probability``.

    Titles and towns are folded first, so that spellings share what is learned. How strongly
    weights are held down, which decides whether a title that tells nothing is ignored, is
    the choice that ranks the jobs of a fifth of the training people best.
    """
    jobs = flatten_job_history(profiles).select(
        "id",
        "title",
        "location",
        "salary",
        strict_date("fromDate").alias("start"),
        strict_date("toDate").alias("end"),
        "toDate",
    ).where(F.col("start").isNotNull())
    jobs = jobs.where(F.col("toDate").isNull() | F.col("end").isNotNull())
    # The outcome horizon is judged against the latest start in the data (one value).
    as_of = jobs.agg(F.max("start")).first()[0]
    days = F.datediff("end", "start")
    ended_early = F.coalesce(days <= horizon_days, F.lit(False))
    horizon_passed = F.date_add("start", horizon_days) <= F.lit(as_of)
    # Of recent jobs only those that ended early would be known, so they teach nothing.
    examples = jobs.where(horizon_passed & F.coalesce(days >= 0, F.lit(True))).select(
        "id",
        "title",
        "location",
        "salary",
        "start",
        F.when(ended_early, 1.0).otherwise(0.0).alias("ended"),
        F.log1p(F.greatest(F.coalesce(F.col("salary"), F.lit(0)), F.lit(0)).cast("double")).alias("log_pay"),
        (F.year("start") + (F.month("start") - 1) / 12.0).alias("start_t"),
        is_test_person(F.col("id")).alias("_test"),
        (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("_tune"),
        category(fold_title("title")).alias("title_cat"),
        category(fold_title("location")).alias("location_cat"),
        category(F.floor(F.col("salary") / 10_000)).alias("pay_band"),
        category(F.year("start")).alias("start_year"),
    )
    examples = stored(examples, "job-ends")
    training, categories = examples.where(~F.col("_test")), ["title_cat", "location_cat", "pay_band", "start_year"]

    def fit(rows: DataFrame, penalty: float):
        learner = LogisticRegression(
            featuresCol="features", labelCol="ended", regParam=penalty, elasticNetParam=1.0, maxIter=15
        )
        return Pipeline(stages=[_hashed([*categories, "log_pay", "start_t"], categories), learner]).fit(rows)

    rank = BinaryClassificationEvaluator(labelCol="ended")
    others, tuning = training.where(~F.col("_tune")), training.where(F.col("_tune"))
    penalty = max(PENALTIES, key=lambda p: rank.evaluate(fit(others, p).transform(tuning)))
    scored = fit(training, penalty).transform(examples.where(F.col("_test")))
    return scored.select(
        "id", "title", "location", "salary", "start", "ended",
        vector_to_array("probability")[1].alias("probability"),
    )


def title_profiles(profiles: DataFrame) -> DataFrame:
    """Per-title features: jobs, mean log pay, mean tenure of ended jobs (days), share
    of jobs still held, number of towns and the share of the title's most common town."""
    jobs = flatten_job_history(profiles).where(F.col("title").isNotNull())
    days = F.datediff(strict_date("toDate"), strict_date("fromDate"))
    base = jobs.groupBy("title").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(F.log1p(F.when(F.col("salary") > 0, F.col("salary")))).alias("log_pay"),
        F.avg(F.when(days >= 0, days)).alias("tenure_days"),
        F.avg(F.col("toDate").isNull().cast("double")).alias("open_share"),
    )
    towns = jobs.groupBy("title", "location").agg(F.count(F.lit(1)).alias("_n"))
    town_stats = towns.groupBy("title").agg(
        F.count(F.lit(1)).alias("towns"), F.max("_n").alias("_top")
    )
    return base.join(town_stats, "title").select(
        "title",
        "jobs",
        F.coalesce("log_pay", F.lit(0.0)).alias("log_pay"),
        F.coalesce("tenure_days", F.lit(0.0)).alias("tenure_days"),
        "open_share",
        F.log1p("towns").alias("log_towns"),
        (F.col("_top") / F.col("jobs")).alias("top_town_share"),
    )


def title_clusters(profiles: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Cluster titles into ``k`` families by pay, tenure, openness and spread over towns
    (standardised features, k-means): ``title, cluster, jobs, log_pay, tenure_days,
    open_share, log_towns, top_town_share``."""
    feats = ["log_pay", "tenure_days", "open_share", "log_towns", "top_town_share"]
    data = title_profiles(profiles)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipe.fit(data)
    return model.transform(data).select("title", "cluster", "jobs", *feats)


def similar_profiles(profiles: DataFrame, loose_from: int = 4) -> DataFrame:
    """Link people whose careers hold nearly the same titles, for deduplication review:
    ``id, similar_to, shared_titles, jaccard``.

    People belong together when their sets of distinct titles are equal, or become equal
    once a title is left out of every set of ``loose_from`` or more. Each person of such a
    group is linked to its smallest id, so people who belong together share a
    ``similar_to`` or are linked themselves. ``jaccard`` is the overlap of the two sets.
    People without titles are left out.

    A person has one key for the whole set and one per title left out, so rows grow with
    people, however many hold the same titles. Groups are reduced map-side to their
    smallest id before anyone is joined to them.
    """
    titles = F.array_sort(F.array_distinct(F.filter("profile.jobHistory.title", lambda t: t.isNotNull())))
    shorter = F.transform("titles", lambda t: F.array_remove("titles", t))
    keys = F.when(F.size("titles") >= loose_from, F.concat(F.array("titles"), shorter)).otherwise(F.array("titles"))
    keyed = (
        profiles.select("id", titles.alias("titles"))
        .where(F.col("id").isNotNull() & (F.size("titles") > 0))
        .select("id", F.size("titles").alias("n"), F.explode(keys).alias("key"))
    )
    groups = cut_lineage(
        keyed.groupBy("key")
        .agg(F.min(F.struct("id", "n")).alias("least"), F.max("id").alias("most"))
        .where(F.col("least.id") < F.col("most"))
        .select("key", F.col("least.id").alias("similar_to"), F.col("least.n").alias("m"))
    )
    shared = F.size("key")
    return (
        keyed.join(groups, "key")
        .where(F.col("id") != F.col("similar_to"))
        .groupBy("id", "similar_to")
        .agg(F.max(shared).alias("shared_titles"), F.max(shared / (F.col("n") + F.col("m") - shared)).alias("jaccard"))
    )
