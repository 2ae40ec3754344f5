"""Writers for delimited text and spreadsheet workbooks."""
