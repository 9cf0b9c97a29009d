"""churnscope: churn and retention analytics for a frequent-flyer loyalty programme on Spark.

From a member export and a monthly flight-activity export the library cleans and profiles the
data, rolls activity up into per-member behavioural features, labels churn from a later time
window, trains and evaluates a churn forest with MLlib, segments members by value, risk and
engagement, and produces report tables, at-risk lists and campaign audiences.  Every operator
takes and returns Spark DataFrames, so the same code runs on a laptop and on a cluster.
"""

from churnscope.config import StudyConfig

__all__ = ["StudyConfig"]
