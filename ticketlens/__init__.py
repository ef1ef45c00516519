"""Help-desk analytics on Spark.

Reads landed help-desk data (tickets, ticket details, survey ratings, contacts,
agents), cleans and enriches it, computes service KPIs, and trains, applies and
explains sentiment, churn and satisfaction models.  Everything is expressed as
DataFrame plans so that Catalyst and adaptive execution pick the physical
strategy.
"""

__version__ = "0.1.0"
