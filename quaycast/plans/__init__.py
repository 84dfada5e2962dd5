"""Jobs over the port-operations tables: each takes a session and a table folder, returns a DataFrame."""
