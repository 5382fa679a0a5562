"""Validate estimates against exact results, brute-force calculations or holdout orders."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from latelane.estimators import (
    complaints,
    delivery_time,
    experiments,
    late_forecast,
    late_risk,
    review_effects,
    shrinkage,
)
from latelane.estimators.lateness_effects import estimate_lateness_effects
from latelane.estimators.purchase_features import (
    filter_purchased_since,
    build_purchase_features,
)
from latelane.operators import facts
from latelane.queries import estimates
from latelane.queries.definitions import VALID_SCORE, with_export_model
from latelane.sources.parquet import ParquetFolder
from latelane.sources.releases import get_live_release
from latelane.sources.schemas import SOURCES
from tests.support import (
    VALID_EXPORT,
    assert_rows,
    make_table_df,
    make_df,
    sample_folder,
    sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large():
    return sample_folder("sf0.1")


@pytest.fixture(scope="module")
def large_orders(large):
    return sql_rows(large, with_export_model("FROM fact"))


def group_by_scope(orders):
    scopes = defaultdict(list)
    for order in orders:
        for year in {None, order["purchase_year"]}:
            for state in {None, order["customer_state"] or None}:
                scopes[year, state].append(order)
    return scopes


def test_approx_percentile_rank_error_is_within_one_percent(spark, large, large_orders):
    scopes = group_by_scope(
        order for order in large_orders if order["eligible_delivery"]
    )
    rows = estimates.approx_delivery_percentiles(spark, large).collect()
    assert {row[:2]: row.eligible for row in rows} == {
        scope: len(orders) for scope, orders in scopes.items()
    }
    for row in rows:
        days = sorted(order["delivery_days"] for order in scopes[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.95), row[3:]):
            low = math.floor((quantile - 0.01) * len(days))
            high = math.ceil((quantile + 0.01) * len(days)) + 1
            assert days[max(low, 1) - 1] <= estimate <= days[min(high, len(days)) - 1]


def test_approx_unique_customers_is_within_five_percent(spark, large, large_orders):
    scopes = group_by_scope(large_orders)
    rows = estimates.approx_unique_customers(spark, large).collect()
    assert {row[:2]: row.orders for row in rows} == {
        scope: len(orders) for scope, orders in scopes.items()
    }
    for row in rows:
        late_orders = [order for order in scopes[row[:2]] if order["is_late"]]
        for orders, estimate in (
            (scopes[row[:2]], row.unique_customers),
            (late_orders, row.late_customers),
        ):
            exact_count = len(
                {order["customer_unique_id"] for order in orders} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_bootstrap_interval_matches_normal_approximation(spark, odd):
    reviewed = pd.DataFrame(
        sql_rows(odd, with_export_model("SELECT is_late, review_score FROM fact"))
    ).dropna()
    late, on_time = (reviewed[reviewed.is_late == flag].review_score for flag in (1, 0))
    gap = late.mean() - on_time.mean()
    std_error = math.hypot(late.sem(), on_time.sem())
    row = estimates.review_gap_interval(spark, odd).first()
    assert row[:3] == (len(late), len(on_time), pytest.approx(gap, abs=1e-12))
    assert row[3:] == pytest.approx(
        (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=0.25 * std_error
    )
    repartitioned_df = facts.orders_with(
        ParquetFolder(spark, odd), facts.with_reviews
    ).repartition(7)
    assert review_effects.bootstrap_review_gap(repartitioned_df).first() == row


def test_review_score_regression_matches_ols_with_dummy_variables(spark, odd):
    orders = pd.DataFrame(
        sql_rows(
            odd, with_export_model("FROM fact WHERE is_late + review_score IS NOT NULL")
        )
    )
    dummies = pd.get_dummies(orders.customer_state.map(repr) + orders.purchase_month)
    design_matrix = np.column_stack(
        [orders.is_late, orders.delivery_days, dummies]
    ).astype(float)
    late_coef, days_coef = np.linalg.lstsq(design_matrix, orders.review_score)[0][
        :2
    ].tolist()
    expected = [
        ("is_late", late_coef, len(orders)),
        ("delivery_days", days_coef, len(orders)),
    ]
    assert_rows(estimates.review_score_regression(spark, odd).collect(), expected)


@pytest.mark.parametrize(
    "days", ["0.1 + 7.3 * is_late", "10.1"], ids=["collinear", "constant"]
)
def test_unidentifiable_coefficients_are_null(spark, days):
    orders = spark.range(0, 999, numPartitions=5).selectExpr(
        "1 AS eligible_delivery",
        "int(id % 2) AS is_late",
        f"double({days}) AS delivery_days",
        "double(1 + id % 5) AS review_score",
        "string(id % 3) AS customer_state",
        "'2018-01' AS purchase_month",
    )
    assert review_effects.fit_review_score_regression(orders).collect() == [
        ("is_late", None, 999),
        ("delivery_days", None, 999),
    ]


def assert_least_squares(orders, rows):
    effects = {(row.factor, row.level): row.effect for row in rows}
    fitted, late_counts = defaultdict(list), Counter()
    for seller, state, month, is_late in orders:
        levels = [
            ("overall", None),
            ("seller", seller),
            ("state", state),
            ("month", month),
        ]
        for level in levels:
            fitted[level].append(sum(map(effects.get, levels)))
            late_counts[level] += is_late
    assert_rows(
        (row[:4] for row in rows),
        [(*level, len(preds), late_counts[level]) for level, preds in fitted.items()],
    )
    for level, preds in fitted.items():
        assert np.mean(preds) == pytest.approx(
            late_counts[level] / len(preds), abs=1e-5
        )
    for factor in ("seller", "state", "month"):
        assert sum(
            row.effect * row.eligible for row in rows if row.factor == factor
        ) == pytest.approx(0, abs=1e-6)


def test_lateness_effects_fit_every_factor_level(spark, odd):
    query = "SELECT sole_seller_id, customer_state, purchase_month, is_late FROM by_seller WHERE is_late IS NOT NULL"
    effects = estimates.lateness_effects(spark, odd)
    assert_least_squares(
        map(dict.values, sql_rows(odd, with_export_model(query))), effects.collect()
    )


def test_lateness_effects_fit_sparsely_connected_design(spark):
    rng = random.Random(8)
    orders = [
        (f"s{i}", str(i + offset), "2018-01", rng.randint(0, 1))
        for i in range(8)
        for offset in (0, 1, 1)
    ]
    orders += [("alone", None, "2018-02", 1), ("alone", None, "2018-03", 0)]
    schema = "sole_seller_id string, customer_state string, purchase_month string, is_late int"
    df = make_df(spark, orders, schema)
    sellers = make_table_df(
        spark,
        "sellers",
        [{"seller_id": seller} for seller in {order[0] for order in orders}],
    )
    effects = estimate_lateness_effects(
        df.selectExpr("*", "1 AS eligible_delivery", "1D AS delivery_days"), sellers
    )
    assert_least_squares(orders, effects.collect())


def test_prior_strength_maximises_likelihood(spark, odd):
    rows = estimates.seller_rate_shrinkage(spark, odd).collect()
    prior_mean = sum(row.late_orders for row in rows) / sum(
        row.eligible_orders for row in rows
    )

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(strength):
        a = prior_mean * strength
        b = (1 - prior_mean) * strength
        return sum(
            log_beta(a + late, b + orders - late) - log_beta(a, b)
            for _, orders, late, *_ in rows
        )

    [mle] = {row.prior_strength for row in rows}
    assert log_likelihood(mle) > max(
        map(log_likelihood, [mle * 0.999, mle * 1.001, *np.geomspace(1, 10_000, 200)])
    )
    for row in rows:
        posterior_mean = (row.late_orders + prior_mean * mle) / (
            row.eligible_orders + mle
        )
        assert row.adjusted_late_pct == pytest.approx(100 * posterior_mean)


@pytest.mark.parametrize(
    ("counts", "prior"),
    [
        ([(5, 0), (9, 0)], (0, 10_000)),
        ([(1, 0), (1, 1)], (0.5, 10_000)),
        ([(40, 10), (80, 20)], (0.25, 10_000)),
        ([(50, 0), (50, 50)], (0.5, 1)),
    ],
    ids=["never late", "single orders", "all alike", "opposites"],
)
def test_fit_prior_boundary_cases(spark, counts, prior):
    assert (
        shrinkage.fit_prior(
            make_df(spark, counts, "eligible_orders bigint, late_orders bigint")
        )
        == prior
    )


def test_segments_are_compact_and_ordered_by_late_rate(spark, large):
    result = estimates.seller_segments(spark, large).toPandas()
    query = """SELECT sole_seller_id, count(*), 100 * avg(is_late), avg(delivery_days), avg(review_score)
        FROM by_seller WHERE is_late IS NOT NULL GROUP BY 1 HAVING count(*) >= 10 AND count(review_score) > 0"""
    assert_rows(
        result.drop(columns="segment").values.tolist(),
        map(dict.values, sql_rows(large, with_export_model(query))),
    )
    features = result[["late_pct", "avg_delivery_days", "mean_review"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.late_pct.is_monotonic_increasing
    )
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) + 1 == result.segment) >= 0.98
    assert (
        squared_distances[result.index, result.segment - 1].sum()
        <= 0.6 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize("blocks", [7, experiments.PAIRING_BLOCKS])
def test_arm_assignment_is_balanced_randomised_and_reproducible(
    spark, large, monkeypatch, blocks
):
    monkeypatch.setattr(experiments, "PAIRING_BLOCKS", blocks)
    rows = sorted(estimates.notification_test_groups(spark, large).collect())
    query = """SELECT customer_unique_id, min(customer_state), count(*) FROM fact
        WHERE order_status IN ('processing', 'shipped') AND customer_unique_id IS NOT NULL GROUP BY 1"""
    assert_rows(
        (row[:3] for row in rows),
        map(dict.values, sql_rows(large, with_export_model(query))),
    )
    arm_sizes = Counter((row.customer_state, row.arm) for row in rows)
    assert all(
        abs(arm_sizes[state, "treatment"] - arm_sizes[state, "control"]) <= 1
        for state, _ in arm_sizes
    )
    largest_state_arms = [row.arm for row in rows if row.customer_state == "KV"]
    assert (
        0.4
        < np.mean(
            [
                prev == curr
                for prev, curr in zip(largest_state_arms, largest_state_arms[1:])
            ]
        )
        < 0.6
    )
    orders = facts.orders_with(
        ParquetFolder(spark, large), facts.with_customer
    ).repartition(5)
    assert sorted(experiments.assign_treatment_arms(orders).collect()) == rows
    assert sorted(experiments.assign_treatment_arms(orders, seed=2).collect()) != rows


def test_experiment_readout_compares_per_customer_mean_scores(spark, odd):
    arms = dict(
        estimates.notification_test_groups(spark, odd)
        .select("customer_unique_id", "arm")
        .collect()
    )
    query = f"""SELECT customer_unique_id, avg(score) AS score FROM fact JOIN (
            SELECT order_id, avg(review_score::INTEGER) AS score
            FROM (SELECT DISTINCT * FROM review_feed WHERE {VALID_SCORE}) GROUP BY 1) USING (order_id)
        WHERE order_status IN ('processing', 'shipped') GROUP BY 1"""
    customers = pd.DataFrame(sql_rows(odd, with_export_model(query)))
    groups = {
        arm: customers.score[customers.customer_unique_id.map(arms) == arm]
        for arm in experiments.ARMS
    }
    arm_sizes = Counter(arms.values())
    arm_stats = [
        value
        for arm, group in groups.items()
        for value in (arm_sizes[arm], len(group), group.mean())
    ]
    effect = groups["treatment"].mean() - groups["control"].mean()
    margin = 1.96 * math.hypot(*(group.sem() for group in groups.values()))
    expected = (*arm_stats, effect, effect - margin, effect + margin)
    assert_rows(estimates.notification_test_readout(spark, odd).collect(), [expected])


def test_late_risk_model_on_holdout_orders(spark, large, large_orders, tmp_path):
    orders = build_purchase_features(ParquetFolder(spark, large))
    late_risk.train(orders, estimates.TRAINING_CUTOFF, str(tmp_path))
    model = get_live_release(spark, str(tmp_path))
    scored = model["predictions"].toPandas()
    assert set(scored.order_id) == {
        order["order_id"]
        for order in large_orders
        if order["purchase_month"] >= "2018-06"
    }
    assert scored.risk.between(0, 1).all()
    labelled = scored.dropna()
    is_late = labelled.is_late == 1
    auc = (labelled.risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.68 and abs(labelled.risk.mean() - is_late.mean()) <= 0.04
    assert model["quality"].first().roc_auc == pytest.approx(auc, abs=1e-3)
    rescored = late_risk.score(
        model, filter_purchased_since(orders, estimates.TRAINING_CUTOFF)
    )
    assert_rows(rescored.collect(), model["predictions"].collect())


def test_delivery_time_model_on_holdout_orders(spark, large, large_orders):
    scored = estimates.delivery_time_model(spark, large).toPandas()
    assert (
        (0 <= scored.predicted_days) & (scored.predicted_days <= scored.promise_days)
    ).all()
    eligible = (order for order in large_orders if order["eligible_delivery"])
    train_orders = [
        order
        for order in eligible
        if order["arrived"].date() < estimates.TRAINING_CUTOFF
    ]
    labelled = scored.dropna()
    baseline_mae = (
        (
            labelled.delivery_days
            - np.median([order["delivery_days"] for order in train_orders])
        )
        .abs()
        .mean()
    )
    assert (
        labelled.delivery_days - labelled.predicted_days
    ).abs().mean() <= 0.95 * baseline_mae
    assert 0.85 <= (labelled.delivery_days <= labelled.promise_days).mean() <= 0.96


@pytest.mark.parametrize(
    "model", [late_risk, delivery_time], ids=["late risk", "delivery time"]
)
def test_predictions_have_no_target_leakage(spark, odd, tmp_path, model):
    sources = {name: ParquetFolder(spark, odd)[name] for name in SOURCES}
    outcomes = {
        "order_status": "'delivered'",
        facts.DELIVERED_AT: "'2019-01-01'",
        facts.SHIPPED_AT: "NULL",
    }
    modified_orders = sources["market_orders"].withColumns(
        {
            name: expr(f"if({facts.PURCHASED_AT} >= '2018-06', {value}, {name})")
            for name, value in outcomes.items()
        }
    )

    def train_and_predict(orders):
        release = model.train(
            build_purchase_features({**sources, "market_orders": orders}),
            estimates.TRAINING_CUTOFF,
            str(tmp_path),
        )
        return sorted(release["predictions"].drop("is_late", "delivery_days").collect())

    original_predictions = train_and_predict(sources["market_orders"])
    assert all(
        math.isfinite(value) for row in original_predictions for value in row[1:]
    )
    assert train_and_predict(modified_orders) == original_predictions


def test_forecast_outperforms_naive_baseline(spark, large, large_orders):
    weeks = estimates.late_volume_backtest(spark, large).toPandas()
    assert weeks.week_start.nunique() == 52
    late = Counter(
        (order["customer_state"], order["promised"].date())
        for order in large_orders
        if order["is_late"]
    )

    def count_late_orders(week, lag_weeks):
        return sum(
            late[week.customer_state, week.week_start + timedelta(day - 7 * lag_weeks)]
            for day in range(7)
        )

    assert list(weeks.actual_late) == [
        count_late_orders(week, 0) for week in weeks.itertuples()
    ]
    naive = [count_late_orders(week, week.weeks_ahead) for week in weeks.itertuples()]
    assert ((weeks.expected_late - weeks.actual_late) ** 2).mean() < 0.7 * (
        (naive - weeks.actual_late) ** 2
    ).mean()
    assert weeks.expected_late.sum() == pytest.approx(weeks.actual_late.sum(), rel=0.25)
    assert weeks.actual_late.between(weeks.late_low, weeks.late_high).mean() >= 0.85


def test_forecast_has_no_lookahead_bias(spark, odd):
    orders = facts.orders_with(ParquetFolder(spark, odd), facts.with_customer)
    as_of = date(2018, 4, 1)
    undelivered = {
        "order_status": "'shipped'",
        "eligible_delivery": "0",
        "is_late": "NULL",
        facts.DELIVERED_AT: "NULL",
    }
    in_transit = f"eligible_delivery = 1 AND date({facts.DELIVERED_AT}) > '{as_of}'"
    snapshot = orders.where(f"date({facts.PURCHASED_AT}) <= '{as_of}'").withColumns(
        {
            name: expr(f"if({in_transit}, {value}, {name})")
            for name, value in undelivered.items()
        }
    )
    forecast = late_forecast.forecast(orders, lit(as_of)).collect()
    assert sum(row.expected_late for row in forecast) > 0
    assert_rows(forecast, late_forecast.forecast(snapshot, lit(as_of)).collect())
    canceled_later = snapshot.replace("shipped", "canceled", "order_status")
    assert_rows(forecast, late_forecast.forecast(canceled_later, lit(as_of)).collect())


def test_backtest_includes_late_orders_for_state_without_forecast(spark, tmp_path):
    orders = facts.orders_with(
        ParquetFolder(spark, write_tables(tmp_path, VALID_EXPORT)), facts.with_customer
    )
    # The only forecast origin is 20 February, before the state's first order.
    weeks = late_forecast.backtest(
        orders, lit(date(2018, 4, 10)), forecasts=1
    ).collect()
    assert weeks == [("KV", 3, date(2018, 3, 7), 0, 0.0, 0.0, 0, 0, 1)]


def test_complaint_topics_recovers_known_topics(spark):
    # Synthetic review comments: mostly about delays for late orders, and about damage for the rest.
    terms = {
        0: "broken dented cracked torn leaking bent chipped smashed",
        1: "waited weeks courier overdue missing stuck depot slow",
    }
    rng, orders, reviews = random.Random(9), [], []
    for i in range(400):
        vocabulary = terms[(i + (rng.random() < 0.1)) % 2].split()
        comment = "It was " + " and ".join(rng.sample(vocabulary, 4)).upper() + "!"
        orders.append((str(i), 1, i % 2))
        reviews.append(
            {"order_id": str(i), "review_score": "1", "review_comment_message": comment}
        )
        reviews.append(
            {
                "order_id": str(i),
                "review_score": "5",
                "review_comment_message": "lovely",
            }
        )
    reviews += [
        {"order_id": "0", "review_score": "2", "review_comment_message": text}
        for text in (None, " ", "?")
    ]
    orders = make_df(
        spark, orders, "order_id string, eligible_delivery int, is_late int"
    )
    topics = complaints.complaint_topics(
        orders, make_table_df(spark, "order_reviews", reviews), topics=2
    ).collect()
    no_terms, damage, delay = sorted(topics, key=lambda topic: topic.late_lift)
    assert (no_terms.topic, no_terms.top_terms, no_terms.reviews) == (
        None,
        complaints.NO_TERMS_LABEL,
        2,
    )
    assert [set(topic.top_terms.split()) for topic in (damage, delay)] == [
        set(terms[late].split()) for late in (0, 1)
    ]
    assert (
        damage.reviews + delay.reviews == 400
        and delay.late_lift > 5
        and damage.late_lift < 0.2
    )


def test_complaint_topics_retains_terms_of_duplicate_comments(spark):
    # Synthetic review comments.
    comments = ["parcel never arrived"] * 300 + [
        "wrong colour",
        "wrong size",
        "broken lid",
        "broken box",
    ]
    reviews = [
        {"order_id": "o", "review_score": "1", "review_comment_message": text}
        for text in comments
    ]
    orders = make_df(
        spark, [("o", 1, 1)], "order_id string, eligible_delivery int, is_late int"
    )
    topics = (
        complaints.complaint_topics(
            orders, make_table_df(spark, "order_reviews", reviews)
        )
        .orderBy("topic")
        .collect()
    )
    assert topics[0].reviews >= 300 and topics[0].top_terms.startswith(
        "arrived never parcel"
    )
    assert sum(topic.reviews for topic in topics) == 304 and all(
        topic.topic <= 5 for topic in topics
    )


@pytest.mark.parametrize(
    ("query", "rows_from_none", "rows_from_one"),
    [
        (estimates.approx_delivery_percentiles, 0, 4),
        (estimates.approx_unique_customers, 0, 4),
        (estimates.review_gap_interval, 1, 1),
        (estimates.review_score_regression, 2, 2),
        (estimates.notification_test_groups, 0, 0),
        (estimates.notification_test_readout, 1, 1),
        (estimates.lateness_effects, 0, 4),
        (estimates.seller_rate_shrinkage, 0, 1),
        (estimates.seller_segments, 0, 0),
        (estimates.late_risk_model, 0, 0),
        (estimates.delivery_time_model, 0, 0),
        (estimates.late_volume_forecast, 0, 4),
        (estimates.review_complaint_topics, 0, 0),
    ],
)
def test_handles_empty_and_single_order_inputs(
    spark, empty, tmp_path, query, rows_from_none, rows_from_one
):
    assert len(query(spark, empty).collect()) == rows_from_none
    assert (
        len(query(spark, write_tables(tmp_path, VALID_EXPORT)).collect())
        == rows_from_one
    )
