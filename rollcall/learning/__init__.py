"""Models trained on directory data: roles, account kinds, owners, initial access and anomalies."""
