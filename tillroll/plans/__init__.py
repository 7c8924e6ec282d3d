"""Query plans: each public function takes a session and the folder of source
tables and returns the DataFrame the query describes."""
