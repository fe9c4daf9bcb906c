-- uses: feeds, kpi_lines, periods, national
SELECT kpi, period_name, national_value, value_excluding FROM national
