"""Jobs and wages by department and sector, the project's largest panel dataset."""
