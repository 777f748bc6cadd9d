-- target: reports.ticket_history
-- mode: append
-- One row per run: the D-1 ticket snapshot's size, appended to a running history.
SELECT date_sub(:as_of, 1) AS snapshot, count(*) AS tickets
FROM {tickets} WHERE dt = date_sub(:as_of, 1)
