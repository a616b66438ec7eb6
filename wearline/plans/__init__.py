"""End-to-end jobs.  Each public function takes a SparkSession and the folder
holding the delivered tables and returns the job's result as a DataFrame."""
