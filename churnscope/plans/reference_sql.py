"""Reference SQL (DuckDB dialect) stating what the study's queries return.

The raw tables are views named loyalty_members, flight_activity, calendar_days and
segment_playbook.  STUDY_TABLES is a chain of common table expressions for the clean inputs, the
features, the labels and the heuristic segment table; each constant below selects one query's
result from it.  The tests run these next to the Spark jobs and compare the results.
"""

from __future__ import annotations

from churnscope.config import SEGMENT_TABLE_COLUMNS

STUDY_TABLES = """
WITH
members_distinct AS (
  SELECT DISTINCT member_id, province, city, gender, education, salary, marital_status,
         loyalty_card, clv, enrollment_type, enrollment_year, enrollment_month,
         cancellation_year, cancellation_month
  FROM loyalty_members),
clean_members AS (
  SELECT * FROM members_distinct
  WHERE member_id IN (SELECT member_id FROM members_distinct GROUP BY member_id HAVING count(*) = 1)),
valid_activity AS (
  SELECT * FROM flight_activity
  WHERE member_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12),
feature_sums AS (
  SELECT member_id,
    CAST(coalesce(sum(flights), 0) AS BIGINT) AS total_flights,
    avg(flights) AS avg_monthly_flights,
    max(flights) AS max_monthly_flights,
    count(*) FILTER (WHERE flights > 0) AS active_months,
    coalesce(sum(distance), 0.0) AS total_distance,
    avg(distance) AS avg_distance,
    coalesce(sum(points_accumulated), 0.0) AS points_accumulated,
    coalesce(sum(points_redeemed), 0.0) AS points_redeemed,
    coalesce(sum(dollar_redeemed), 0.0) AS dollar_redeemed,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (6, 7, 8)), 0) AS BIGINT) AS summer_flights,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (12, 1, 2)), 0) AS BIGINT) AS winter_flights,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (10, 11, 12)), 0) AS BIGINT) AS q4_flights
  FROM valid_activity WHERE year = 2017 GROUP BY member_id),
member_features AS (
  SELECT member_id, total_flights, avg_monthly_flights, max_monthly_flights, active_months,
    total_distance, avg_distance, points_accumulated, points_redeemed, dollar_redeemed,
    CASE WHEN points_accumulated > 0 THEN points_redeemed / points_accumulated ELSE 0.0 END AS redemption_rate,
    CAST(active_months AS DOUBLE) / 12.0 AS flight_consistency,
    summer_flights, winter_flights, q4_flights
  FROM feature_sums),
salary_step1 AS (
  SELECT member_id, province, salary AS salary_raw, CASE WHEN salary >= 0 THEN salary END AS s1
  FROM clean_members),
province_medians AS (
  SELECT province, quantile_cont(s1, 0.5) AS med FROM salary_step1
  WHERE province IS NOT NULL GROUP BY province),
salary_step2 AS (
  SELECT a.member_id, a.salary_raw, coalesce(a.s1, p.med) AS s2
  FROM salary_step1 a LEFT JOIN province_medians p ON a.province = p.province),
salary_clean AS (
  SELECT member_id, salary_raw, coalesce(s2, (SELECT quantile_cont(s2, 0.5) FROM salary_step2)) AS salary
  FROM salary_step2),
member_codes AS (
  SELECT member_id,
    CAST(CASE loyalty_card WHEN 'Star' THEN 1 WHEN 'Nova' THEN 2 WHEN 'Aurora' THEN 3 END AS INTEGER) AS card_tier,
    CAST(CASE education WHEN 'High School or Below' THEN 1 WHEN 'College' THEN 2 WHEN 'Bachelor' THEN 3
         WHEN 'Master' THEN 4 WHEN 'Doctor' THEN 5 END AS INTEGER) AS edu_level,
    CAST(CASE WHEN enrollment_type = '2018 Promotion' THEN 1 ELSE 0 END AS INTEGER) AS is_promo,
    CASE WHEN enrollment_month BETWEEN 1 AND 12 THEN make_date(enrollment_year, enrollment_month, 1) END AS enroll_date
  FROM clean_members),
member_encodings AS (
  SELECT member_id, card_tier, edu_level, is_promo, enroll_date,
    CAST(trunc(CAST(date_diff('day', enroll_date, DATE '2018-12-01') AS DOUBLE) / 30.44) AS INTEGER) AS tenure_months
  FROM member_codes),
label_flights AS (
  SELECT member_id, coalesce(sum(flights), 0) AS f FROM valid_activity
  WHERE year = 2018 AND month BETWEEN 1 AND 6 GROUP BY member_id),
churn_labels AS (
  SELECT m.member_id,
    CAST(CASE WHEN m.cancellation_year IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_formal,
    CAST(CASE WHEN coalesce(l.f, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn_behavioral
  FROM clean_members m LEFT JOIN label_flights l ON m.member_id = l.member_id),
segment_base AS (
  SELECT f.member_id, f.total_flights, f.active_months, f.q4_flights, f.summer_flights, f.winter_flights,
    e.card_tier, e.is_promo, e.tenure_months, l.churn_behavioral, m.clv, f.flight_consistency,
    f.redemption_rate, f.points_accumulated, f.points_redeemed, s.salary,
    1.0 - least(greatest(f.flight_consistency, 0.0), 1.0) AS churn_prob,
    m.province, m.city, m.gender, m.education, m.marital_status, m.loyalty_card, m.enrollment_type
  FROM member_features f
  LEFT JOIN clean_members m ON f.member_id = m.member_id
  LEFT JOIN salary_clean s ON f.member_id = s.member_id
  LEFT JOIN member_encodings e ON f.member_id = e.member_id
  LEFT JOIN churn_labels l ON f.member_id = l.member_id),
clv_edges AS (
  SELECT quantile_cont(clv, 0.25) AS q1, quantile_cont(clv, 0.5) AS q2, quantile_cont(clv, 0.75) AS q3
  FROM segment_base),
segment_scored AS (
  SELECT b.*,
    CASE WHEN b.clv IS NULL THEN NULL WHEN b.clv <= e.q1 THEN 'Low Value' WHEN b.clv <= e.q2 THEN 'Mid-Low Value'
         WHEN b.clv <= e.q3 THEN 'Mid-High Value' ELSE 'High Value' END AS value_tier,
    CASE WHEN b.churn_prob > 0 AND b.churn_prob <= 0.3 THEN 'Low Risk'
         WHEN b.churn_prob > 0.3 AND b.churn_prob <= 0.6 THEN 'Medium Risk'
         WHEN b.churn_prob > 0.6 AND b.churn_prob <= 1 THEN 'High Risk' END AS risk_bucket,
    CAST(CASE WHEN b.flight_consistency > 0.5 OR b.redemption_rate > 0.1 THEN 1 ELSE 0 END AS INTEGER) AS engaged
  FROM segment_base b CROSS JOIN clv_edges e),
segment_flags AS (
  SELECT *, coalesce(value_tier IN ('Mid-High Value', 'High Value'), false) AS hv,
            coalesce(risk_bucket = 'High Risk', false) AS hr
  FROM segment_scored),
segment_table AS (
  SELECT *,
    CASE WHEN hv AND hr THEN 'At-Risk VIPs' WHEN hv AND engaged = 1 THEN 'Champions'
         WHEN hr THEN 'About to Lapse' WHEN engaged = 1 THEN 'Promising' ELSE 'Hibernating' END AS segment
  FROM segment_flags),
at_risk AS (
  SELECT * FROM segment_table
  WHERE segment IN ('At-Risk VIPs', 'About to Lapse') AND churn_prob >= 0.6 AND loyalty_card IS NOT NULL),
quadrants AS (
  SELECT member_id, value_tier, risk_bucket,
    CASE WHEN hv AND hr THEN 'High Value - At Risk' WHEN hv THEN 'High Value - Loyal'
         WHEN hr THEN 'Low Value - At Risk' ELSE 'Low Value - Stable' END AS quadrant
  FROM segment_table),
matrix_population AS (
  SELECT f.*, b.salary, b.card_tier, b.clv, b.is_promo, b.tenure_months, b.gender, b.marital_status,
         b.churn_behavioral, e.edu_level
  FROM member_features f JOIN segment_base b ON f.member_id = b.member_id
  JOIN member_encodings e ON f.member_id = e.member_id
  WHERE b.churn_behavioral IS NOT NULL),
gender_kept AS (
  SELECT DISTINCT gender AS category FROM matrix_population WHERE gender IS NOT NULL
  EXCEPT SELECT min(gender) FROM matrix_population),
marital_kept AS (
  SELECT DISTINCT marital_status AS category FROM matrix_population WHERE marital_status IS NOT NULL
  EXCEPT SELECT min(marital_status) FROM matrix_population),
matrix_raw AS (
  SELECT member_id,
    CAST(total_flights AS DOUBLE) AS total_flights, avg_monthly_flights,
    CAST(max_monthly_flights AS DOUBLE) AS max_monthly_flights, CAST(active_months AS DOUBLE) AS active_months,
    total_distance, avg_distance, points_accumulated, points_redeemed, redemption_rate, flight_consistency,
    CAST(summer_flights AS DOUBLE) AS summer_flights, CAST(winter_flights AS DOUBLE) AS winter_flights,
    CAST(q4_flights AS DOUBLE) AS q4_flights, salary, CAST(card_tier AS DOUBLE) AS card_tier, clv,
    CAST(is_promo AS DOUBLE) AS is_promo, CAST(tenure_months AS DOUBLE) AS tenure_months,
    CAST(edu_level AS DOUBLE) AS edu_level,
    CASE WHEN 'Male' IN (SELECT category FROM gender_kept) AND gender = 'Male' THEN 1.0 ELSE 0.0 END AS gender_male,
    CASE WHEN 'Married' IN (SELECT category FROM marital_kept) AND marital_status = 'Married' THEN 1.0 ELSE 0.0 END AS marital_status_married,
    CASE WHEN 'Single' IN (SELECT category FROM marital_kept) AND marital_status = 'Single' THEN 1.0 ELSE 0.0 END AS marital_status_single,
    churn_behavioral AS label
  FROM matrix_population),
"""

MODEL_INPUTS = (
    "total_flights", "avg_monthly_flights", "max_monthly_flights", "active_months",
    "total_distance", "avg_distance", "points_accumulated", "points_redeemed",
    "redemption_rate", "flight_consistency", "summer_flights", "winter_flights", "q4_flights",
    "salary", "card_tier", "clv", "is_promo", "tenure_months", "edu_level",
    "gender_male", "marital_status_married", "marital_status_single",
)


def _with(body: str) -> str:
    """The study tables followed by a final SELECT."""
    chain = STUDY_TABLES
    medians = ",\n".join(f"coalesce(quantile_cont({c}, 0.5), 0.0) AS {c}" for c in MODEL_INPUTS)
    filled = ",\n".join(f"coalesce(r.{c}, m.{c}) AS {c}" for c in MODEL_INPUTS)
    chain += f"matrix_medians AS (SELECT {medians} FROM matrix_raw),\n"
    chain += f"model_matrix AS (SELECT r.member_id, {filled}, r.label FROM matrix_raw r CROSS JOIN matrix_medians m),\n"
    chain += ("scored_rows AS (SELECT x.member_id, x.label, s.churn_prob, "
              "CAST(CASE WHEN s.churn_prob > 0.4 THEN 1 ELSE 0 END AS INTEGER) AS prediction "
              "FROM model_matrix x LEFT JOIN segment_base s ON x.member_id = s.member_id),\n")
    chain += ("score_counts AS (SELECT churn_prob, count(*) FILTER (WHERE label = 1) AS pos, "
              "count(*) FILTER (WHERE label = 0) AS neg FROM scored_rows GROUP BY churn_prob),\n")
    chain += ("roc_points AS (SELECT churn_prob, pos, neg, "
              "sum(pos) OVER (ORDER BY churn_prob DESC) AS cum_pos, sum(neg) OVER (ORDER BY churn_prob DESC) AS cum_neg, "
              "row_number() OVER (ORDER BY churn_prob DESC) AS point FROM score_counts)\n")
    return chain + body


SEGMENT_COLUMNS = ", ".join(SEGMENT_TABLE_COLUMNS)

MEMBERS_INGEST = "SELECT * FROM clean_members"
ACTIVITY_INGEST = "SELECT * FROM valid_activity"
CALENDAR_INGEST = """
SELECT a.member_id, a.year, a.month, a.flights, make_date(a.year, a.month, 1) AS activity_date,
       c.start_of_quarter, c.start_of_year
FROM valid_activity a LEFT JOIN calendar_days c ON c.date = make_date(a.year, a.month, 1)"""
SALARY_CLEANING = "SELECT member_id, salary_raw, salary FROM salary_clean"
SALARY_INVALID_COUNTS = """
SELECT 'before' AS stage, count(*) FILTER (WHERE salary < 0) AS negative_count,
       count(*) FILTER (WHERE salary IS NULL) AS null_count FROM clean_members
UNION ALL
SELECT 'after', count(*) FILTER (WHERE salary < 0), count(*) FILTER (WHERE salary IS NULL) FROM salary_clean"""
SALARY_SUMMARY = """
SELECT count(salary) AS count, avg(salary) AS mean, stddev_samp(salary) AS std, min(salary) AS min,
       quantile_cont(salary, 0.25) AS q25, quantile_cont(salary, 0.5) AS q50,
       quantile_cont(salary, 0.75) AS q75, max(salary) AS max
FROM salary_clean"""
MEMBER_ENCODINGS = "SELECT member_id, card_tier, edu_level, is_promo, enroll_date, tenure_months FROM member_encodings"
CATEGORY_DUMMIES = """
SELECT p.member_id, 'gender' AS feature, k.category, CAST(coalesce(p.gender = k.category, false) AS INTEGER) AS flag
FROM matrix_population p CROSS JOIN gender_kept k
UNION ALL
SELECT p.member_id, 'marital_status', k.category, CAST(coalesce(p.marital_status = k.category, false) AS INTEGER)
FROM matrix_population p CROSS JOIN marital_kept k"""
MEMBER_TIMELINE = """
SELECT a.member_id, make_date(a.year, a.month, 1) AS activity_date,
  CAST(dense_rank() OVER (PARTITION BY a.member_id ORDER BY make_date(a.year, a.month, 1)) AS INTEGER) AS month_seq,
  a.flights, a.distance, a.points_accumulated, a.points_redeemed, m.loyalty_card, m.province
FROM valid_activity a LEFT JOIN clean_members m ON a.member_id = m.member_id"""
MODEL_MATRIX = "SELECT * FROM model_matrix"
MEMBER_PREVIEW = """
SELECT CAST(row_number() OVER (ORDER BY member_id) AS INTEGER) AS position, member_id, province, city,
       loyalty_card, clv, salary, enrollment_year, enrollment_month
FROM clean_members ORDER BY member_id LIMIT 5"""
MEMBER_ACTIVITY_FEATURES = "SELECT * FROM member_features"
CHURN_LABELS = "SELECT * FROM churn_labels"
CHURN_DEFINITION_COMPARISON = """
SELECT count(*) AS members, avg(churn_formal) AS formal_rate, avg(churn_behavioral) AS behavioral_rate,
       avg(CASE WHEN churn_formal = churn_behavioral THEN 1.0 ELSE 0.0 END) AS agreement_rate,
       avg(CASE WHEN churn_formal = 1 THEN CAST(churn_behavioral AS DOUBLE) END) AS cancelled_inactive_share
FROM churn_labels"""
CHURN_DEFINITION_VALIDATION = """
SELECT count(*) AS population,
       count(*) FILTER (WHERE churn_formal = 1 AND churn_behavioral = 1) AS both,
       coalesce(count(*) FILTER (WHERE churn_formal = 1 AND churn_behavioral = 1)
                / nullif(CAST(count(*) FILTER (WHERE churn_behavioral = 1) AS DOUBLE), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (WHERE churn_formal = 1 AND churn_behavioral = 1)
                / nullif(CAST(count(*) FILTER (WHERE churn_formal = 1) AS DOUBLE), 0), 0.0) AS recall
FROM churn_labels WHERE member_id IN (SELECT member_id FROM member_features)"""
LABEL_BALANCE = """
SELECT count(*) AS rows, CAST(22 AS INTEGER) AS feature_count, count(*) FILTER (WHERE label = 1) AS churners,
       count(*) FILTER (WHERE label = 1) / nullif(CAST(count(*) AS DOUBLE), 0) AS churn_rate
FROM model_matrix"""
MONTHLY_ACTIVITY_TREND = """
SELECT year, month, count(*) AS rows, count(DISTINCT member_id) FILTER (WHERE flights > 0) AS flying_members,
       CAST(coalesce(sum(flights), 0) AS BIGINT) AS flights, coalesce(sum(distance), 0.0) AS distance,
       coalesce(sum(points_accumulated), 0.0) AS points_accumulated,
       coalesce(sum(points_redeemed), 0.0) AS points_redeemed, coalesce(sum(dollar_redeemed), 0.0) AS dollar_redeemed
FROM valid_activity GROUP BY year, month"""
ENROLLMENT_COHORT_CHURN = """
SELECT m.enrollment_year, count(*) AS members, avg(l.churn_formal) AS formal_rate,
       avg(l.churn_behavioral) AS behavioral_rate
FROM churn_labels l JOIN clean_members m ON l.member_id = m.member_id GROUP BY m.enrollment_year"""
CARD_CHURN_RATES = """
SELECT loyalty_card, count(*) AS members, avg(churn_behavioral) AS behavioral_rate,
       avg(churn_prob) AS avg_churn_prob, avg(clv) AS avg_clv
FROM segment_table WHERE loyalty_card IS NOT NULL GROUP BY loyalty_card"""
TRIGGER_QUARTER_DROP = """
SELECT member_id, q3_flights, q4_flights FROM (
  SELECT member_id,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (7, 8, 9)), 0) AS BIGINT) AS q3_flights,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (10, 11, 12)), 0) AS BIGINT) AS q4_flights
  FROM valid_activity WHERE year = 2017 GROUP BY member_id)
WHERE q3_flights > 0 AND 2 * q4_flights < q3_flights"""
TRIGGER_THIRD_FLIGHT = """
SELECT member_id, year, min(month) AS month, CAST(arg_min(to_date, month) AS BIGINT) AS flights_to_date FROM (
  SELECT member_id, year, month,
    sum(f) OVER (PARTITION BY member_id, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_date
  FROM (SELECT member_id, year, month, coalesce(sum(flights), 0) AS f FROM valid_activity GROUP BY ALL))
WHERE to_date >= 3 GROUP BY member_id, year"""
TRIGGER_ANNIVERSARY = """
SELECT member_id, enrollment_year, CAST(2018 - enrollment_year AS INTEGER) AS years_enrolled
FROM clean_members WHERE enrollment_month = 12 AND enrollment_year < 2018"""
SEGMENT_TABLE = f"SELECT {SEGMENT_COLUMNS} FROM segment_table"
HEURISTIC_CHURN_SCORE = "SELECT member_id, churn_prob FROM segment_base"
THRESHOLD_PREDICTIONS = "SELECT member_id, label, churn_prob, prediction FROM scored_rows"
CONFUSION_MATRIX = """
SELECT CASE g.a WHEN 0 THEN 'Active' ELSE 'Churned' END AS actual,
       CASE g.p WHEN 0 THEN 'Active' ELSE 'Churned' END AS predicted,
       (SELECT count(*) FROM scored_rows s WHERE s.label = g.a AND s.prediction = g.p) AS members
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(a, p)"""
CLASSIFICATION_REPORT = """
, counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM scored_rows),
ratios AS (
  SELECT *, tp + fp + fn + tn AS n,
    coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0.0) AS p0, coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0.0) AS r0,
    coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS p1, coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS r1,
    tn + fp AS s0, tp + fn AS s1 FROM counts),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM ratios)
SELECT 'Active' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT 'Churned', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(CAST(n AS DOUBLE), 0), 0.0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, n FROM f"""
ROC_CURVE = """
, totals AS (SELECT sum(pos) AS P, sum(neg) AS N FROM score_counts)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 THEN 0.0 END AS tpr FROM totals
UNION ALL
SELECT CAST(point AS INTEGER), churn_prob, CASE WHEN N > 0 THEN cum_neg / N END, CASE WHEN P > 0 THEN cum_pos / P END
FROM roc_points CROSS JOIN totals"""
ROC_AUC = """
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(neg * (cum_pos - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM roc_points"""
CLASS_WEIGHTS = """
, class_rows AS (SELECT label, count(*) AS c FROM model_matrix GROUP BY label),
train_rows AS (SELECT label, c - CAST(floor(0.2 * c + 0.5) AS BIGINT) AS rows FROM class_rows)
SELECT label, rows, (SELECT sum(rows) FROM train_rows) / (2.0 * rows) AS weight FROM train_rows WHERE rows > 0"""
VALUE_TIERS = "SELECT member_id, clv, value_tier FROM segment_table"
MEMBER_SEGMENTS = "SELECT member_id, churn_prob, value_tier, engaged, risk_bucket, segment FROM segment_table"
PLAYBOOK_ATTACH = """
SELECT s.member_id, s.segment, p.audience, p.timing, p.action, p.rationale, p.metric
FROM segment_table s LEFT JOIN segment_playbook p ON s.segment = p.segment"""
QUADRANT_SEGMENTS = "SELECT * FROM quadrants"
PRIORITY_MEMBERS = """
SELECT CAST(row_number() OVER (ORDER BY churn_prob DESC, clv DESC NULLS LAST, member_id) AS INTEGER) AS position,
       member_id, churn_prob, clv, value_tier, loyalty_card, province
FROM segment_table WHERE member_id IN (SELECT member_id FROM quadrants WHERE quadrant = 'High Value - At Risk')
ORDER BY churn_prob DESC, clv DESC NULLS LAST, member_id LIMIT 10"""
CAMPAIGN_AUDIENCES = """
SELECT member_id, 'At-Risk VIPs' AS campaign, segment FROM segment_table WHERE hv AND churn_prob > 0.6
UNION ALL SELECT member_id, 'About to Lapse', segment FROM segment_table WHERE NOT hv AND churn_prob > 0.6 AND q4_flights = 0
UNION ALL SELECT member_id, 'Promising', segment FROM segment_table
  WHERE value_tier = 'Mid-Low Value' AND churn_prob < 0.3 AND flight_consistency > 0.25
UNION ALL SELECT member_id, 'Champions', segment FROM segment_table
  WHERE value_tier = 'High Value' AND churn_prob < 0.3 AND redemption_rate > 0.1
UNION ALL SELECT member_id, 'Hibernating', segment FROM segment_table WHERE total_flights = 0 AND churn_behavioral = 1"""
OVERVIEW_KPIS = """
SELECT count(*) AS members, count(*) FILTER (WHERE churn_behavioral = 1) AS behavioral_churners,
       count(*) FILTER (WHERE churn_prob > 0.6) AS high_risk_members, avg(clv) AS avg_clv,
       count(*) FILTER (WHERE segment = 'At-Risk VIPs') AS at_risk_vips
FROM segment_table"""
SEGMENT_COUNTS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, segment) AS INTEGER) AS position, segment, count(*) AS members
FROM segment_table GROUP BY segment"""
SEGMENT_AVG_CLV = """
SELECT CAST(row_number() OVER (ORDER BY avg(clv) ASC NULLS LAST, segment) AS INTEGER) AS position, segment, avg(clv) AS avg_clv
FROM segment_table GROUP BY segment"""
SEGMENT_MEANS_ORDERED = """
SELECT o.position, o.segment, a.avg_clv, a.avg_churn_prob
FROM (VALUES (1, 'Champions'), (2, 'Promising'), (3, 'At-Risk VIPs'), (4, 'About to Lapse'), (5, 'Hibernating')) o(position, segment)
LEFT JOIN (SELECT segment, avg(clv) AS avg_clv, avg(churn_prob) AS avg_churn_prob FROM segment_table GROUP BY segment) a
ON o.segment = a.segment"""
SEGMENT_PROFILE = """
SELECT segment, count(*) AS members, (round_even(round((avg(clv)) * 100, 9), 0) / 100) AS avg_clv, (round_even(round((avg(total_flights)) * 100, 9), 0) / 100) AS avg_flights,
       (round_even(round((avg(redemption_rate)) * 100, 9), 0) / 100) AS avg_redemption_rate, (round_even(round((avg(churn_prob)) * 100, 9), 0) / 100) AS avg_churn_prob,
       (round_even(round((avg(CASE WHEN card_tier >= 2 THEN 1.0 ELSE 0.0 END)) * 100, 9), 0) / 100) AS upper_card_share
FROM segment_table GROUP BY segment"""
PROVINCE_RISK_TOP10 = """
SELECT CAST(row_number() OVER (ORDER BY share DESC, province) AS INTEGER) AS position, province, members,
       (round_even(round((avg_clv) * 100, 9), 0) / 100) AS avg_clv, (round_even(round((avg_churn_prob) * 100, 9), 0) / 100) AS avg_churn_prob,
       (round_even(round((share) * 100, 9), 0) / 100) AS high_risk_share
FROM (SELECT province, count(*) AS members, avg(clv) AS avg_clv, avg(churn_prob) AS avg_churn_prob,
             avg(CASE WHEN churn_prob > 0.6 THEN 1.0 ELSE 0.0 END) AS share
      FROM segment_table WHERE province IS NOT NULL GROUP BY province)
ORDER BY share DESC, province LIMIT 10"""
CARD_OPTIONS = "SELECT DISTINCT loyalty_card FROM segment_table WHERE loyalty_card IS NOT NULL"
AT_RISK_EXPORT = """
SELECT member_id, segment, churn_prob, clv, total_flights, active_months, redemption_rate, loyalty_card, province
FROM at_risk"""
AT_RISK_SUMMARY = "SELECT count(*) AS members, coalesce(sum(clv), 0.0) AS clv_at_risk, avg(churn_prob) AS avg_churn_prob FROM at_risk"
AT_RISK_LIST = """
SELECT row_number() OVER (ORDER BY churn_prob DESC, member_id) AS position, member_id, segment,
       (round_even(round((churn_prob) * 1000, 9), 0) / 1000) AS churn_prob, clv, total_flights, active_months, redemption_rate, loyalty_card, province
FROM at_risk"""
SEGMENT_KPIS = """
SELECT 'Champions' AS segment, count(*) AS members, avg(clv) AS avg_clv, avg(churn_prob) AS avg_churn_prob,
       avg(total_flights) AS avg_flights
FROM segment_table WHERE segment = 'Champions'"""
CONSISTENCY_HISTOGRAM = """
, r AS (SELECT CASE WHEN min(flight_consistency) = max(flight_consistency) THEN min(flight_consistency) - 0.5
                    ELSE min(flight_consistency) END AS lo,
               CASE WHEN min(flight_consistency) = max(flight_consistency) THEN max(flight_consistency) + 0.5
                    ELSE max(flight_consistency) END AS hi
        FROM segment_table WHERE segment = 'Champions' AND flight_consistency IS NOT NULL HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 13.0 AS w FROM r),
b AS (SELECT CAST(least(floor((s.flight_consistency - w.lo) / w.w), 12) AS INTEGER) AS bin
      FROM segment_table s CROSS JOIN w WHERE s.segment = 'Champions' AND s.flight_consistency IS NOT NULL)
SELECT CAST(g.bin AS INTEGER) AS bin, w.lo + g.bin * w.w AS lower, w.lo + (g.bin + 1) * w.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS members
FROM w CROSS JOIN range(13) g(bin)"""
CARD_BREAKDOWN = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, loyalty_card) AS INTEGER) AS position, loyalty_card, count(*) AS members
FROM segment_table WHERE segment = 'Champions' AND loyalty_card IS NOT NULL GROUP BY loyalty_card"""
SEGMENT_BY_PROVINCE = """
SELECT province, segment, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY province) AS share, avg(churn_prob) AS avg_churn_prob
FROM segment_table WHERE province IS NOT NULL GROUP BY province, segment"""
VALUE_RISK_CROSSTAB = """
SELECT value_tier, risk_bucket, count(*) AS members, coalesce(sum(clv), 0.0) AS total_clv, avg(churn_prob) AS avg_churn_prob
FROM segment_table GROUP BY value_tier, risk_bucket"""
SEGMENT_MEMBERS = """
SELECT member_id, segment, churn_prob, clv, value_tier, risk_bucket, total_flights, flight_consistency, loyalty_card
FROM segment_table WHERE segment = 'At-Risk VIPs'"""
MEMBER_PROFILE_LOOKUP = f"""
SELECT {', '.join('s.' + c for c in SEGMENT_TABLE_COLUMNS)}, p.audience, p.timing, p.action, p.rationale, p.metric
FROM segment_table s LEFT JOIN segment_playbook p ON s.segment = p.segment
WHERE s.member_id = (SELECT min(member_id) FROM segment_table)"""
MISSING_VALUE_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("clv", "flight_consistency", "redemption_rate", "points_accumulated",
                                  "points_redeemed", "salary", "churn_prob") else "")
    + f") AS null_count FROM segment_table HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for c in SEGMENT_TABLE_COLUMNS
)
TABLE_SHAPES = """
SELECT 'loyalty_members' AS table_name, (SELECT count(*) FROM loyalty_members) AS row_count, 14 AS column_count
UNION ALL SELECT 'flight_activity', (SELECT count(*) FROM flight_activity), 9
UNION ALL SELECT 'calendar_days', (SELECT count(*) FROM calendar_days), 4
UNION ALL SELECT 'clean_members', (SELECT count(*) FROM clean_members), 14
UNION ALL SELECT 'valid_activity', (SELECT count(*) FROM valid_activity), 9
UNION ALL SELECT 'member_features', (SELECT count(*) FROM member_features), 15
UNION ALL SELECT 'segment_table', (SELECT count(*) FROM segment_table), 27"""


CHURN_DENSITY_BY_SEGMENT = """
, stats AS (
  SELECT segment, count(*) AS n, stddev_samp(churn_prob) AS s, min(churn_prob) AS lo, max(churn_prob) AS hi
  FROM segment_table WHERE churn_prob IS NOT NULL GROUP BY segment HAVING count(*) > 5),
kept AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h, hi - lo AS r FROM stats WHERE s > 0),
grid AS (SELECT k.segment, k.n, k.h, CAST(g.point AS INTEGER) AS point, (k.lo - k.r / 2) + g.point * (k.r * 2) / 999.0 AS x
         FROM kept k CROSS JOIN range(1000) g(point))
SELECT g.segment, g.point, g.x,
       sum(exp(-((g.x - t.churn_prob) / g.h) * ((g.x - t.churn_prob) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN segment_table t ON t.segment = g.segment AND t.churn_prob IS NOT NULL
GROUP BY g.segment, g.point, g.x, g.n, g.h"""
PROVINCE_RISK_FORMATTED = """
, top AS (""" + PROVINCE_RISK_TOP10 + """)
SELECT position, province, coalesce(format('{:,}', members), 'N/A') AS members_text,
       coalesce('$' || format('{:,.0f}', round_even(avg_clv, 0)), 'N/A') AS avg_clv_text, avg_churn_prob,
       coalesce(format('{:.1f}', high_risk_share * 100) || '%', 'N/A') AS high_risk_share_text
FROM top"""
LAPSE_MONTH_DISTRIBUTION = """
, last_flight AS (
  SELECT member_id, max(year * 12 + month - 1) AS idx FROM valid_activity
  WHERE flights > 0 AND year * 12 + month - 1 BETWEEN 2017 * 12 AND 2018 * 12 + 5 GROUP BY member_id)
SELECT CAST(floor(idx / 12) AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month, count(*) AS members,
       count(*) / sum(count(*)) OVER () AS share
FROM last_flight GROUP BY idx"""
REDEMPTION_AFTER_DROP = """
, quarters AS (
  SELECT member_id, year * 4 + (month - 1) // 3 AS q, coalesce(sum(flights), 0) AS flights,
         coalesce(bool_or(points_redeemed > 0), false) AS redeemed
  FROM valid_activity GROUP BY ALL),
dropped AS (
  SELECT a.member_id, a.q + 1 AS q FROM quarters a LEFT JOIN quarters b ON a.member_id = b.member_id AND b.q = a.q + 1
  WHERE a.flights > 0 AND 2 * coalesce(b.flights, 0) < a.flights AND a.q BETWEEN 2017 * 4 AND 2018 * 4 + 1)
SELECT CAST(d.q // 4 AS INTEGER) AS year, CAST(d.q % 4 + 1 AS INTEGER) AS quarter, count(*) AS dropped_members,
       count(*) FILTER (WHERE n.redeemed) AS redeemed_next_quarter,
       count(*) FILTER (WHERE n.redeemed) / count(*) AS share
FROM dropped d LEFT JOIN quarters n ON n.member_id = d.member_id AND n.q = d.q + 1 GROUP BY d.q"""
PROVINCE_CHURN_RATES = """
SELECT m.province, count(*) AS members, avg(l.churn_formal) AS formal_rate, avg(l.churn_behavioral) AS behavioral_rate,
       avg(m.clv) AS avg_clv
FROM churn_labels l JOIN clean_members m ON l.member_id = m.member_id
WHERE m.province IS NOT NULL GROUP BY m.province"""
TENURE_BAND_CHURN = """
SELECT CAST(datesub('month', e.enroll_date, DATE '2018-12-01') // 12 AS INTEGER) AS tenure_years, count(*) AS members,
       avg(l.churn_formal) AS formal_rate, avg(l.churn_behavioral) AS behavioral_rate
FROM churn_labels l JOIN member_encodings e ON l.member_id = e.member_id
WHERE e.enroll_date IS NOT NULL GROUP BY 1"""
POINTS_BALANCE_BY_CARD = """
SELECT loyalty_card, count(*) AS members, sum(points_accumulated) AS points_earned,
       sum(points_redeemed) AS points_redeemed, sum(points_accumulated - points_redeemed) AS points_balance,
       avg(points_accumulated - points_redeemed) AS avg_balance
FROM segment_table WHERE loyalty_card IS NOT NULL GROUP BY loyalty_card"""
CANCELLATION_SURVIVAL_CURVE = """
, stays AS (
  SELECT loyalty_card, cancellation_year IS NOT NULL AS gone,
         CASE WHEN cancellation_year IS NULL THEN 2018 * 12 + 12 ELSE cancellation_year * 12 + cancellation_month END
           - enrollment_year * 12 - enrollment_month AS months
  FROM clean_members WHERE loyalty_card IS NOT NULL AND enrollment_month BETWEEN 1 AND 12
    AND (cancellation_year IS NULL OR cancellation_month BETWEEN 1 AND 12)),
events AS (
  SELECT a.loyalty_card, a.months, count(*) AS cancelled,
         (SELECT count(*) FROM stays b WHERE b.loyalty_card = a.loyalty_card AND b.months >= a.months) AS at_risk
  FROM stays a WHERE a.gone AND a.months >= 0 GROUP BY a.loyalty_card, a.months)
SELECT loyalty_card, CAST(months AS INTEGER) AS months, at_risk, cancelled,
       (SELECT product(1 - p.cancelled / p.at_risk) FROM events p WHERE p.loyalty_card = e.loyalty_card AND p.months <= e.months) AS survival
FROM events e"""
CARD_UPGRADE_CANDIDATES = """
, medians AS (
  SELECT card_tier, median(total_flights) AS flights, median(points_redeemed) AS redeemed FROM segment_table GROUP BY card_tier)
SELECT s.member_id, s.loyalty_card, CASE m.card_tier WHEN 2 THEN 'Nova' ELSE 'Aurora' END AS next_card, s.total_flights, s.points_redeemed,
       m.flights AS next_median_flights, m.redeemed AS next_median_redeemed
FROM segment_table s JOIN medians m ON m.card_tier = s.card_tier + 1
WHERE s.segment = 'Promising' AND s.total_flights >= m.flights AND s.points_redeemed >= m.redeemed"""
CAMPAIGN_UPLIFT = f"""
, audience AS ({CAMPAIGN_AUDIENCES}),
marked AS (
  SELECT campaign, (member_id, campaign) IN (SELECT (member_id, campaign) FROM campaign_outcomes WHERE contact_date < DATE '2018-10-01') AS contacted,
         CAST(member_id IN (SELECT member_id FROM valid_activity WHERE year = 2018 AND month >= 10 AND flights > 0) AS INTEGER) AS active
  FROM audience)
SELECT campaign, count(*) FILTER (WHERE contacted) AS contacted, count(*) FILTER (WHERE NOT contacted) AS not_contacted,
       avg(active) FILTER (WHERE contacted) AS contacted_active_rate, avg(active) FILTER (WHERE NOT contacted) AS not_contacted_active_rate,
       avg(active) FILTER (WHERE contacted) - avg(active) FILTER (WHERE NOT contacted) AS uplift
FROM marked GROUP BY campaign"""
PLAYBOOK_SUCCESS_METRICS = """
, contacts AS (
  SELECT member_id, campaign, contact_date, count(opened_on) > 0 AS opened, count(offer_redeemed_on) > 0 AS redeemed,
         count(card_upgraded_on) > 0 AS upgraded, greatest(coalesce(max(referral_signups), 0), 0) AS signups,
         max(survey_score) FILTER (WHERE survey_score BETWEEN 0 AND 10) AS score
  FROM campaign_outcomes GROUP BY ALL),
rated AS (
  SELECT c.*, EXISTS (SELECT 1 FROM valid_activity a WHERE a.member_id = c.member_id AND a.flights > 0
    AND a.year * 12 + a.month - year(c.contact_date) * 12 - month(c.contact_date) BETWEEN 1 AND 3) AS back
  FROM contacts c)
SELECT p.segment AS campaign, count(r.member_id) AS contacts, count(DISTINCT r.member_id) AS members,
       avg(CAST(back AS INTEGER)) AS reactivation_rate, avg(CAST(opened AS INTEGER)) AS open_rate,
       avg(CAST(redeemed AS INTEGER)) AS redemption_rate, avg(CAST(upgraded AS INTEGER)) AS upgrade_rate,
       100.0 * sum(signups) / nullif(count(DISTINCT r.member_id), 0) AS signups_per_100,
       count(score) / nullif(count(r.member_id), 0) AS survey_rate,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / nullif(count(score), 0) AS nps
FROM segment_playbook p LEFT JOIN rated r ON r.campaign = p.segment GROUP BY p.segment"""
POINTS_EXPIRY_SCHEDULE = """
, months AS (
  SELECT member_id, make_date(CAST(year AS BIGINT), CAST(month AS BIGINT), 1) AS m,
         sum(CASE WHEN points_accumulated > 0 AND NOT isnan(points_accumulated) THEN points_accumulated ELSE 0 END) AS earned,
         sum(CASE WHEN points_redeemed > 0 AND NOT isnan(points_redeemed) THEN points_redeemed ELSE 0 END) AS redeemed
  FROM valid_activity GROUP BY ALL),
spent AS (SELECT member_id, sum(redeemed) AS redeemed FROM months GROUP BY member_id),
rest AS (
  SELECT a.member_id, a.m, a.earned,
         greatest(0, any_value(s.redeemed) - coalesce(sum(b.earned), 0)) AS still_spent
  FROM months a JOIN spent s ON s.member_id = a.member_id LEFT JOIN months b ON b.member_id = a.member_id AND b.m < a.m
  GROUP BY a.member_id, a.m, a.earned)
SELECT member_id, CAST(m + INTERVAL 2 YEAR AS DATE) AS expiry_month, earned, earned - still_spent AS expiring_points
FROM rest WHERE earned > still_spent"""
WINBACK_CONTACT_LIST = f"""
, audience AS ({CAMPAIGN_AUDIENCES}),
tries AS (
  SELECT c.member_id, c.contact_date, EXISTS (SELECT 1 FROM valid_activity a WHERE a.member_id = c.member_id AND a.flights > 0
    AND a.year * 12 + a.month - year(c.contact_date) * 12 - month(c.contact_date) BETWEEN 1 AND 3) AS won
  FROM (SELECT DISTINCT member_id, contact_date FROM campaign_outcomes WHERE campaign = 'Hibernating') c)
SELECT a.member_id, count(t.contact_date) AS attempts, count(*) FILTER (WHERE won) AS win_backs, avg(CAST(won AS INTEGER)) AS win_back_rate,
       CASE WHEN count(t.contact_date) >= 2 AND avg(CAST(won AS INTEGER)) < 0.05 THEN 1 ELSE 0 END AS suppressed
FROM audience a LEFT JOIN tries t ON t.member_id = a.member_id WHERE a.campaign = 'Hibernating' GROUP BY a.member_id"""
MISSING_ACTIVITY_MONTHS = """
, span AS (SELECT y AS year, m AS month FROM (VALUES (2017), (2018)) a(y), range(1, 13) b(m))
SELECT c.member_id, CAST(s.year AS INTEGER) AS year, CAST(s.month AS INTEGER) AS month,
       CASE WHEN s.year = 2017 THEN 'features' WHEN s.month <= 6 THEN 'label' END AS used_for
FROM clean_members c JOIN span s ON (s.year, s.month) >= (c.enrollment_year, c.enrollment_month)
WHERE c.enrollment_month BETWEEN 1 AND 12
  AND NOT EXISTS (SELECT 1 FROM valid_activity a WHERE a.member_id = c.member_id AND a.year = s.year AND a.month = s.month)"""
POINT_IN_TIME_TRAINING_SET = """
, cutoffs AS (SELECT make_date(2018, m, 1) AS cutoff, 2018 * 12 + m AS at FROM range(1, 8) r(m)),
known AS (
  SELECT c.cutoff, a.* FROM valid_activity a JOIN cutoffs c
  ON a.year * 12 + a.month BETWEEN c.at - 12 AND c.at - 1 AND a.loaded_at < c.cutoff + INTERVAL 9 DAY),
later AS (
  SELECT c.cutoff, a.member_id, sum(coalesce(a.flights, 0)) AS flights FROM valid_activity a JOIN cutoffs c
  ON a.year * 12 + a.month BETWEEN c.at AND c.at + 5 GROUP BY ALL),
joined AS (
  SELECT *, make_date(CAST(enrollment_year AS BIGINT), CAST(enrollment_month AS BIGINT), 1) AS enrolled
  FROM clean_members WHERE enrollment_month BETWEEN 1 AND 12),
sums AS (
  SELECT member_id, cutoff, CAST(coalesce(sum(flights), 0) AS BIGINT) AS total_flights, avg(flights) AS avg_monthly_flights,
    max(flights) AS max_monthly_flights, count(*) FILTER (WHERE flights > 0) AS active_months,
    coalesce(sum(distance), 0.0) AS total_distance, avg(distance) AS avg_distance,
    coalesce(sum(points_accumulated), 0.0) AS points_accumulated, coalesce(sum(points_redeemed), 0.0) AS points_redeemed,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (6, 7, 8)), 0) AS BIGINT) AS summer_flights,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (12, 1, 2)), 0) AS BIGINT) AS winter_flights,
    CAST(coalesce(sum(flights) FILTER (WHERE month IN (10, 11, 12)), 0) AS BIGINT) AS q4_flights
  FROM known GROUP BY member_id, cutoff)
SELECT s.member_id, s.cutoff, total_flights, avg_monthly_flights, max_monthly_flights, active_months, total_distance, avg_distance,
  points_accumulated, points_redeemed, CASE WHEN points_accumulated > 0 THEN points_redeemed / points_accumulated ELSE 0.0 END AS redemption_rate,
  active_months / 12.0 AS flight_consistency, summer_flights, winter_flights, q4_flights,
  CAST(trunc(date_diff('day', m.enrolled, s.cutoff) / 30.44) AS INTEGER) AS tenure_months,
  CAST(coalesce(m.enrollment_type = '2018 Promotion', FALSE) AS INTEGER) AS is_promo,
  CAST(coalesce(l.flights, 0) = 0 AS INTEGER) AS label
FROM sums s JOIN joined m ON m.member_id = s.member_id AND m.enrolled < s.cutoff
LEFT JOIN later l ON l.member_id = s.member_id AND l.cutoff = s.cutoff"""
CAMPAIGN_CALENDAR = f"""
, audience AS ({CAMPAIGN_AUDIENCES}),
running AS (
  SELECT member_id, month, sum(sum(flights)) OVER (PARTITION BY member_id ORDER BY month) AS flights
  FROM valid_activity WHERE year = 2018 GROUP BY member_id, month),
due AS (
  SELECT a.member_id, a.campaign, m.month FROM audience a CROSS JOIN range(1, 13) m(month)
  WHERE a.campaign = 'About to Lapse' OR a.campaign = 'Hibernating' AND m.month IN (1, 7)
     OR a.campaign = 'At-Risk VIPs' AND m.month = 1 AND a.member_id IN (
          SELECT member_id FROM valid_activity WHERE year = 2017 GROUP BY member_id
          HAVING coalesce(sum(flights) FILTER (WHERE month IN (7, 8, 9)), 0) > 2 * coalesce(sum(flights) FILTER (WHERE month >= 10), 0))
     OR a.campaign = 'Promising' AND m.month = (SELECT min(r.month) FROM running r WHERE r.member_id = a.member_id AND r.flights >= 3)
     OR a.campaign = 'Champions' AND m.month = (SELECT c.enrollment_month FROM clean_members c WHERE c.member_id = a.member_id AND c.enrollment_year < 2018))
SELECT d.member_id, d.campaign, CAST(d.month AS INTEGER) AS due_month, p.action FROM due d LEFT JOIN segment_playbook p ON p.segment = d.campaign"""


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    plain = {
        "table_shapes": TABLE_SHAPES,
        "salary_invalid_counts": SALARY_INVALID_COUNTS,
        "salary_summary": SALARY_SUMMARY,
        "missing_value_report": MISSING_VALUE_REPORT,
        "salary_cleaning": SALARY_CLEANING,
        "member_encodings": MEMBER_ENCODINGS,
        "category_dummies": CATEGORY_DUMMIES,
        "member_timeline": MEMBER_TIMELINE,
        "model_matrix": MODEL_MATRIX,
        "member_preview": MEMBER_PREVIEW,
        "member_activity_features": MEMBER_ACTIVITY_FEATURES,
        "churn_labels": CHURN_LABELS,
        "churn_definition_comparison": CHURN_DEFINITION_COMPARISON,
        "churn_definition_validation": CHURN_DEFINITION_VALIDATION,
        "label_balance": LABEL_BALANCE,
        "monthly_activity_trend": MONTHLY_ACTIVITY_TREND,
        "enrollment_cohort_churn": ENROLLMENT_COHORT_CHURN,
        "card_churn_rates": CARD_CHURN_RATES,
        "trigger_quarter_drop": TRIGGER_QUARTER_DROP,
        "trigger_third_flight": TRIGGER_THIRD_FLIGHT,
        "trigger_anniversary": TRIGGER_ANNIVERSARY,
        "members_ingest": MEMBERS_INGEST,
        "activity_ingest": ACTIVITY_INGEST,
        "calendar_ingest": CALENDAR_INGEST,
        "segment_table_build": SEGMENT_TABLE,
        "segment_table_load_or_build": SEGMENT_TABLE,
        "at_risk_export": AT_RISK_EXPORT,
        "member_profile_lookup": MEMBER_PROFILE_LOOKUP,
        "activity_stream_ingest": ACTIVITY_INGEST,
        "class_weights": CLASS_WEIGHTS,
        "heuristic_churn_score": HEURISTIC_CHURN_SCORE,
        "threshold_predictions": THRESHOLD_PREDICTIONS,
        "confusion_matrix": CONFUSION_MATRIX,
        "roc_curve": ROC_CURVE,
        "roc_auc": ROC_AUC,
        "value_tiers": VALUE_TIERS,
        "member_segments": MEMBER_SEGMENTS,
        "playbook_attach": PLAYBOOK_ATTACH,
        "quadrant_segments": QUADRANT_SEGMENTS,
        "priority_members_top10": PRIORITY_MEMBERS,
        "campaign_audiences": CAMPAIGN_AUDIENCES,
        "overview_kpis": OVERVIEW_KPIS,
        "segment_counts": SEGMENT_COUNTS,
        "segment_avg_clv": SEGMENT_AVG_CLV,
        "segment_means_ordered": SEGMENT_MEANS_ORDERED,
        "segment_profile": SEGMENT_PROFILE,
        "province_risk_top10": PROVINCE_RISK_TOP10,
        "card_options": CARD_OPTIONS,
        "at_risk_summary": AT_RISK_SUMMARY,
        "segment_kpis": SEGMENT_KPIS,
        "card_breakdown": CARD_BREAKDOWN,
        "at_risk_list": AT_RISK_LIST,
        "segment_by_province": SEGMENT_BY_PROVINCE,
        "value_risk_crosstab": VALUE_RISK_CROSSTAB,
        "segment_members": SEGMENT_MEMBERS,
        "province_churn_rates": PROVINCE_CHURN_RATES,
        "tenure_band_churn": TENURE_BAND_CHURN,
        "points_balance_by_card": POINTS_BALANCE_BY_CARD,
        "lapse_month_distribution": LAPSE_MONTH_DISTRIBUTION,
        "redemption_after_drop": REDEMPTION_AFTER_DROP,
        "cancellation_survival_curve": CANCELLATION_SURVIVAL_CURVE,
        "card_upgrade_candidates": CARD_UPGRADE_CANDIDATES,
        "campaign_uplift": CAMPAIGN_UPLIFT,
        "playbook_success_metrics": PLAYBOOK_SUCCESS_METRICS,
        "campaign_calendar": CAMPAIGN_CALENDAR,
        "point_in_time_training_set": POINT_IN_TIME_TRAINING_SET,
        "points_expiry_schedule": POINTS_EXPIRY_SCHEDULE,
        "winback_contact_list": WINBACK_CONTACT_LIST,
        "missing_activity_months": MISSING_ACTIVITY_MONTHS,
        "member_features_stream": MEMBER_ACTIVITY_FEATURES,
        "monthly_activity_stream": MONTHLY_ACTIVITY_TREND,
        "churn_labels_stream": CHURN_LABELS,
        "segment_table_stream_refresh": SEGMENT_TABLE,
    }
    out = {name: _with(body if body.lstrip().startswith(",") else "\n" + body) for name, body in plain.items()}
    out["classification_report"] = _with(CLASSIFICATION_REPORT)
    out["consistency_histogram"] = _with(CONSISTENCY_HISTOGRAM)
    out["churn_density_by_segment"] = _with(CHURN_DENSITY_BY_SEGMENT)
    out["province_risk_formatted"] = _with(PROVINCE_RISK_FORMATTED)
    return out
