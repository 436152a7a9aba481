"""Bronze, silver and gold layers that turn landed files into the tables read by downstream jobs."""
