"""Analyses implemented as DataFrame transformations.

Arguments are named for the table they expect:

    events     rows returned by `scope.filter_reporting_events`
    activity   one row per user and period, from `activity.user_activity`
    census     user counts by dimension, from `census.build_user_summary` (also named `user_summary`)
"""
