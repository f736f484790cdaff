"""Query plans: each function takes a session and the folder holding the
tables, and returns the answer as a DataFrame. Jobs with side effects (writing
the clean table, quarantine, models, answers) write under the session's shared
checkpoint folder."""
