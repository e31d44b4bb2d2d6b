"""Every job of the library by name.  Each takes ``(spark, data_dir)``, reads the input
tables of that folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans import (approximate, audience, behaviour, daily_refresh, history, ingest, label_links, layouts, learning, maintenance,
                             quality, raw_etl, reports, star)
from starhouse.streaming import feedback
from starhouse.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    star: ["staging_events_load", "staging_songs_load", "users_dimension", "artists_dimension",
           "time_dimension", "songs_dimension", "songplays_fact", "star_load"],
    quality: ["reconciliation_report", "warehouse_etl_run", "primary_key_audit", "foreign_key_audit",
              "width_violation_audit", "play_match_diagnostics", "catalog_fanout", "catalog_conflicts",
              "artist_name_variants", "duplicate_event_report", "column_null_profile"],
    maintenance: ["songplays_incremental_append", "users_upsert", "time_dimension_merge",
                  "songplays_partitioned_export", "bucketed_song_join", "songplays_time_range",
                  "enriched_songplays", "star_key_order_store"],
    reports: ["top_songs", "top_artists", "plays_by_hour", "plays_by_weekday", "daily_active_users",
              "monthly_active_users", "plays_by_level", "listener_summary", "app_session_summary",
              "inactivity_sessions", "level_history", "upgrade_funnel", "monthly_song_rank",
              "song_transitions", "plays_by_region", "plays_by_platform", "new_vs_returning_daily",
              "registration_cohort_retention", "listening_seconds_daily", "artist_month_rollup",
              "page_daily_counts", "error_rate_daily", "guest_activity_daily", "favorite_artist",
              "cancelled_listeners", "artist_listener_overlap", "song_feedback", "ad_load_daily", "top_songs_by_region"],
    behaviour: ["session_skip_rate", "shared_account_report", "song_feedback_by_song_id", "unmatched_play_candidates",
                "catalog_duplicate_titles"],
    layouts: ["popular_song_join", "songplays_curve_store", "weekend_songplays"],
    history: ["songplays_with_listener_then"],
    label_links: ["label_record_links"],
    raw_etl: ["raw_files_etl_run"],
    daily_refresh: ["warehouse_daily_refresh"],
    audience: ["rolling_active_listeners", "subscriber_base_daily"],
    ingest: ["log_files_load", "song_files_load", "log_files_validated_load", "song_files_validated_load",
             "log_line_quarantine", "song_doc_quarantine", "incremental_log_load", "late_event_report",
             "song_doc_key_drift"],
    streaming: ["streaming_log_ingest", "streaming_songplays", "streaming_plays_per_window",
                "streaming_active_users_hourly", "streaming_session_windows", "streaming_event_dedup"],
    feedback: ["streaming_song_feedback"],
    approximate: ["approx_listeners_per_song", "approx_session_length_quantiles", "approx_top_titles",
                  "stratified_play_sample"],
    learning: ["song_recommendations", "churn_prediction", "listener_taste_clusters", "artist_transition_rank",
               "daily_plays_forecast", "upgrade_propensity", "next_title_prediction"],
}

JOBS: dict[str, Job] = {name: getattr(mod, name) for mod, names in _MODULES.items() for name in names}
