"""Account risk jobs that combine logins, transactions and fraud review verdicts."""
