-- uses: summary_report
-- swaps: wl_lines for wl_lines_with_late, aeris_lines for aeris_lines_with_late
-- swaps: eseye_lines for eseye_lines_with_late, vodafone_lines for vodafone_lines_with_late
SELECT * FROM summary_report
