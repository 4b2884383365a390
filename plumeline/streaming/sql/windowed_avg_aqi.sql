WITH records AS ${streaming/feed_records}
SELECT * FROM ${streaming/closed_windows}
