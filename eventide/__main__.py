"""Command line: run one job over a folder of input tables.

    python -m eventide list
    python -m eventide run hot_items /data/shop --show 20
    python -m eventide run order_outcomes /data/shop --output /data/out/order_outcomes

``--output`` writes the result as Parquet; otherwise every row (or report text) is printed,
or the first ones with ``--show``.
On a cluster, ship the package with ``spark-submit --py-files`` and run this module the
same way; set ``spark.checkpoint.dir`` to a folder all executors share, because the
landing and streaming jobs keep their tables and checkpoints under it.
"""

from __future__ import annotations

import argparse
import sys

from eventide.plans import (affinity, audits, items, landing, logins, orders, recommendations, refunds, searches,
                            streams, topic, urls, users)
from eventide.session import build_session
from eventide.sources.text import print_reports, print_rows

JOBS = {
    "behavior_ingest": items.run_behavior_ingest,
    "behavior_rejects": items.run_behavior_rejects,
    "hot_items": items.run_hot_items,
    "hot_items_report": items.run_hot_items_report,
    "hot_items_approx": items.run_hot_items_approx,
    "item_conversion_daily": items.run_item_conversion_daily,
    "item_window_counts": items.run_item_window_counts,
    "hot_items_bought": items.run_hot_items_bought,
    "hot_categories": items.run_hot_categories,
    "hot_items_per_category": items.run_hot_items_per_category,
    "behavior_window_counts": items.run_behavior_window_counts,
    "hot_viewers": items.run_hot_viewers,
    "hot_items_daily": items.run_hot_items_daily,
    "window_distinct_users_approx": items.run_window_distinct_users_approx,
    "behavior_repeated_lines": items.run_behavior_repeated_lines,
    "access_log_ingest": urls.run_access_log_ingest,
    "access_log_rejects": urls.run_access_log_rejects,
    "hot_urls": urls.run_hot_urls,
    "hot_urls_report": urls.run_hot_urls_report,
    "url_window_counts": urls.run_url_window_counts,
    "hot_urls_wide": urls.run_hot_urls_wide,
    "hot_ips": urls.run_hot_ips,
    "url_distinct_ips_approx": urls.run_url_distinct_ips_approx,
    "url_sessions": urls.run_url_sessions,
    "session_conversion": urls.run_session_conversion,
    "user_retention": users.run_user_retention,
    "item_purchase_funnel": users.run_item_purchase_funnel,
    "abandoned_carts": users.run_abandoned_carts,
    "search_clicks": searches.run_search_clicks,
    "items_viewed_together": affinity.run_items_viewed_together,
    "item_recommendations": recommendations.run_item_recommendations,
    "login_bursts": logins.run_login_bursts,
    "login_repeat_failures": logins.run_login_repeat_failures,
    "login_bursts_wide": logins.run_login_bursts_wide,
    "ip_login_bursts": logins.run_ip_login_bursts,
    "login_fail_sequences": logins.run_login_fail_sequences,
    "login_fail_sequences_wide": logins.run_login_fail_sequences_wide,
    "login_alert_summary": logins.run_login_alert_summary,
    "login_takeover_suspects": logins.run_login_takeover_suspects,
    "order_outcomes": orders.run_order_outcomes,
    "order_outcomes_wide": orders.run_order_outcomes_wide,
    "order_timeouts": orders.run_order_timeouts,
    "order_pay_latency": orders.run_order_pay_latency,
    "late_paid_orders": orders.run_late_paid_orders,
    "order_timeout_rate": orders.run_order_timeout_rate,
    "unmatched_pays": orders.run_unmatched_pays,
    "refunds_due": refunds.run_refunds_due,
    "pay_latency_quantiles": orders.run_pay_latency_quantiles,
    "order_status_upsert": landing.run_order_status_upsert,
    "behavior_lines_to_table": landing.run_behavior_lines_to_table,
    "access_log_to_table": landing.run_access_log_to_table,
    "behavior_topic_decode": topic.run_behavior_topic_decode,
    "hot_items_from_topic_report": topic.run_hot_items_from_topic_report,
    "event_type_profile": audits.run_event_type_profile,
    "repeated_events": audits.run_repeated_events,
    "topic_redelivered_values": audits.run_topic_redelivered_values,
    "topic_lateness": topic.run_topic_lateness,
    "hot_items_stream": streams.run_hot_items_stream,
    "hot_items_stream_restart": streams.run_hot_items_stream_restart,
    "hot_urls_stream": streams.run_hot_urls_stream,
    "hot_urls_stream_restart": streams.run_hot_urls_stream_restart,
    "hot_items_from_topic": streams.run_hot_items_from_topic,
    "behavior_topic_to_table": streams.run_behavior_topic_to_table,
    "item_window_counts_live": streams.run_item_window_counts_live,
    "login_bursts_stream": streams.run_login_bursts_stream,
    "login_fail_sequences_stream": streams.run_login_fail_sequences_stream,
    "order_outcomes_stream": streams.run_order_outcomes_stream,
    "order_outcomes_stream_restart": streams.run_order_outcomes_stream_restart,
    "late_window_counts": streams.late_window_counts,
    "late_rows_side_output": streams.late_rows_side_output,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, help="print only so many rows, as a table")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(f"eventide-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    elif "report" in result.columns:
        print_reports(result)
    elif args.show is not None:
        result.show(args.show, truncate=False)
    else:
        print_rows(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
