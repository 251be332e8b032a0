SELECT DISTINCT file_name FROM published_metrics WHERE project_name = 'grain' AND data_year = 2024
