"""Reports and analyses: functions that take a session and a source and return a DataFrame."""
