"""Jobs over a tables folder: each reads the tiers and logs it needs and returns a DataFrame.

Every job takes the Spark session and the folder holding the tables (``live_<plural>``,
``archive_<plural>``, ``inbound_events``, ``api_requests``), plus keyword parameters with
documented defaults. Jobs that write (ingest, rollover, exports) work in a new folder under the
session's checkpoint folder and return what they wrote, read back.
"""
