"""townsquare: Spark jobs for the activity data of a small social network.

Users, posts, messages, likes and locations live in two tiers - a live tier that ingest appends
to and a date-partitioned archive that a rollover moves rows into. The package turns request logs
and inbound event streams into stored rows, rolls the live tier into the archive, looks records up
across both tiers in bulk, and searches posts and messages for brand mentions.
"""
