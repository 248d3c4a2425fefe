-- Each ticket's newest grading.
SELECT * FROM reply_grades
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY graded_at DESC, grade_id DESC) = 1
