"""DataFrame operators of the daily report and its companion jobs."""
