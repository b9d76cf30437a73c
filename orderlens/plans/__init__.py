"""Jobs: functions that read a data folder, run operators and write stored tables."""
